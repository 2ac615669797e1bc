import datetime
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from outlay.sources import csv
from tests.builders import column, csv_line, table


@pytest.fixture
def csv_file(tmp_path):
    def write(text):
        path = tmp_path / "source.csv"
        path.write_text(text, encoding="utf-8", newline="")
        return str(path)

    return write


def test_schema_inference_accounts_for_type_mismatch_in_last_record(spark, csv_file):
    records = (
        "1,1,2021-01-01,2021-01-01,1,\n" * 3000 + "+2,2e3,2024-02-29,2023-02-30,TBD,\n"
    )
    df = csv.scan_csv(spark, csv_file(f"whole,number,day,no_day,text,empty\n{records}"))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    assert df.tail(1) == [
        (2, 2000.0, datetime.date(2024, 2, 29), "2023-02-30", "TBD", None)
    ]


def test_preserves_special_characters_and_whitespace_and_reads_empty_fields_as_null(
    spark, csv_file
):
    df = csv.scan_csv(
        spark, csv_file('a,b\r\n"x, ""y""\nz", padded \r\n"",back\\slash\r\n')
    )
    assert df.collect() == [('x, "y"\nz', " padded "), (None, "back\\slash")]


@pytest.mark.parametrize("delimiter", csv.DELIMITERS)
def test_detects_delimiter_from_header_with_byte_order_mark(spark, csv_file, delimiter):
    df = csv.scan_csv(
        spark, csv_file(f'\ufeffid{delimiter}"a, b; c, d"\n1{delimiter}x\n')
    )
    assert (df.columns, df.collect()) == (["id", "a, b; c, d"], [(1, "x")])


def test_resolves_schema_columns_by_name_ignoring_order_and_case(spark, csv_file):
    df = csv.scan_csv(
        spark,
        csv_file("Amount,extra,ID\n5,x,007\n"),
        StructType.fromDDL("id string, amount double"),
    )
    assert df.collect() == [("007", 5.0)]


def test_scan_csv_raises_on_wrong_field_count(spark, csv_file):
    with pytest.raises(PySparkException, match="malformed CSV record: 3"):
        csv.scan_csv(spark, csv_file("a,b\n1,2\n3\n")).collect()


def test_malformed_records_are_quarantined_with_raw_text_and_reason(spark, csv_file):
    # The malformed records are synthetic test data.
    fields_df = csv.scan_fields(
        spark, csv_file('id,amount\na,1.5\nb,"1,234.00"\nc\nd,1,2\ne,\n')
    )
    valid_df, malformed_df = csv.split_malformed(
        fields_df, StructType.fromDDL("id string, amount double")
    )
    assert valid_df.collect() == [("a", 1.5), ("e", None)]
    assert dict(malformed_df.collect()) == {
        'b,"1,234.00"': "unreadable amount",
        "c": "wrong number of fields",
        "d,1,2": "wrong number of fields",
    }


def test_multiline_records_round_trip_across_multiple_files(spark, tmp_path):
    texts = [f'{n},"line\nbreak"' for n in range(20)] + ['20,"unclosed']
    records_df = table(spark, [(text,) for text in texts], "text string").repartition(3)
    output_dir = str(tmp_path / "export.csv")
    assert column(
        csv.write_records(records_df, "text", ["n", "note"], output_dir), "text"
    ) == ['20,"unclosed']
    assert sorted(csv.scan_csv(spark, output_dir).collect()) == [
        (n, "line\nbreak") for n in range(20)
    ]


def read_records_and_errors(spark, path):
    fields_df = csv.scan_fields(spark, path)
    errors_df = fields_df.filter(f"{csv.MALFORMED_COLUMN} IS NOT NULL").select(
        f"{csv.MALFORMED_COLUMN}.*"
    )
    return Counter(
        map(tuple, csv.filter_well_formed_records(fields_df).collect())
    ), Counter(map(tuple, errors_df.collect()))


def test_malformed_quoting_invalidates_only_the_affected_line(spark, csv_file):
    # The malformed records are synthetic test data.
    malformed_lines = ['1,ab"c', '2,"abc"def', '3,"never closed']
    valid_text = "".join(f"{n},plain\r\n" for n in range(50))
    records, errors = read_records_and_errors(
        spark,
        csv_file("\r\n".join(["id,note", '0,"a\r\nb"', *malformed_lines, valid_text])),
    )
    assert records == Counter(
        [("0", "a\r\nb"), *((str(n), "plain") for n in range(50))]
    )
    assert errors == {(text, "broken quoting"): 1 for text in malformed_lines}


def test_preserves_records_between_two_unmatched_quotes(spark, csv_file):
    records, errors = read_records_and_errors(
        spark, csv_file('a,b\n1,"open\n2,kept\n3 inches",x\n4,"two\nlines",ragged\n')
    )
    assert records == {("2", "kept"): 1}
    assert dict(list(errors)) == {
        '1,"open': "broken quoting",
        '3 inches",x': "broken quoting",
        '4,"two\nlines",ragged': "wrong number of fields",
    }


@pytest.mark.parametrize(
    "pieces", [["a", "b,c", "\n", "\r\n", '"', ",", "long " * 40], ["\nx,y\n"]]
)
def test_parallel_read_handles_records_spanning_input_splits(
    spark, csv_file, configure, pieces
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(1)
    rows = [
        (str(n), "".join(rng.choices(pieces, k=rng.randint(1, 4)))) for n in range(80)
    ]
    rows += [("longer than several splits", "1,2\n" * 500), ("last", "x")]
    path = csv_file(
        "\n".join(["id,note", *(csv_line(dict(enumerate(row))) for row in rows)])
    )
    assert spark.read.text(path).rdd.getNumPartitions() > 5
    fields_df = csv.scan_fields(spark, path)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert Counter(map(tuple, fields_df.collect())) == Counter(
        (*row, None) for row in rows
    )
