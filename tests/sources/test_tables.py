import pytest
from pyspark.sql.functions import spark_partition_id

from outlay.sources import tables
from tests.builders import get_compression_codecs, column, raw_contract, write_parquet


def test_scan_source_prefers_explicit_path_then_first_existing_candidate(
    spark, tmp_path
):
    missing_path = str(tmp_path / "absent.csv")
    csv_path = tmp_path / "RAW.CSV"
    csv_path.write_text("contractid\nfrom csv\n")
    parquet_path = write_parquet(tmp_path / "raw.data", [raw_contract("from parquet")])
    assert column(
        tables.scan_source(spark, None, [missing_path, str(csv_path), parquet_path]),
        "contractid",
    ) == ["from csv"]
    assert column(
        tables.scan_source(spark, parquet_path, [str(csv_path)]), "contractid"
    ) == ["from parquet"]
    with pytest.raises(FileNotFoundError):
        tables.scan_source(spark, None, [missing_path])


def test_datasets_use_snappy_summaries_use_zstd_and_both_overwrite_existing_output(
    spark, tmp_path
):
    for row_count in (9, 2):
        dataset_df = tables.write_dataset(
            spark.range(row_count), str(tmp_path / "rows.parquet")
        )
        summary_df = tables.write_summary(spark.range(row_count), str(tmp_path), "sums")
        assert (dataset_df.count(), summary_df.count()) == (row_count, row_count)
    assert get_compression_codecs(tmp_path / "rows.parquet") == {"SNAPPY"}
    assert get_compression_codecs(tmp_path / "sums.parquet") == {"ZSTD"}


def test_write_dataset_refuses_to_overwrite_its_input(spark, tmp_path):
    path = str(tmp_path / "odd name 100%.parquet")
    stored_df = tables.write_dataset(spark.range(3), path)
    with pytest.raises(ValueError, match="is an input"):
        tables.write_dataset(stored_df.filter("id > 0"), path)
    assert stored_df.count() == 3


def test_write_dataset_refuses_to_overwrite_folder_with_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        tables.write_dataset(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_single_row_group_is_repartitioned_only_when_large(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "CORES_PER_ROW_GROUP", 1)
    source_df = tables.scan_parquet(
        spark, write_parquet(tmp_path / "one group.parquet", [raw_contract()] * 500)
    )
    assert tables.repartition_if_unsplittable(source_df) is source_df

    monkeypatch.setattr(tables, "LARGE_ROW_GROUP", 500)
    repartitioned_df = tables.repartition_if_unsplittable(source_df)
    assert (repartitioned_df.schema, repartitioned_df.collect()) == (
        source_df.schema,
        source_df.collect(),
    )
    assert (
        len(set(column(repartitioned_df, spark_partition_id())))
        > spark.sparkContext.defaultParallelism // 2
    )
