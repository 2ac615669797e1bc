import hashlib

from outlay.llm.line_dedup import (
    find_boilerplate_lines,
    boilerplate_report,
    remove_boilerplate,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, to_sorted_tuples, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (1, "own line\nnotice\n\nlocal motto", "a"),
    (2, "  notice\t\r\nlocal motto\n", "a"),
    (3, "notice\nnotice", "b"),
    (3, "notice\nnotice", "b"),
    (3, "two sites\n\nnotice", "c"),
    (None, "notice\ntwo sites\nlocal motto", None),
    (4, "two sites\n\n" + "notice\n" * 50_000 + "end", "b"),
]


def test_removes_only_lines_meeting_distinct_site_threshold(spark, either_plan):
    docs_df = with_clashing_columns(
        spark.createDataFrame([*ROWS, (5, None, "a"), (6, "", "b")], SCHEMA)
    )
    assert to_sorted_tuples(
        boilerplate_report(docs_df, min_sites=3).collect()
    ) == to_sorted_tuples(
        [
            (1, "own line\n\nlocal motto", 4, 1),
            (2, "local motto\n", 3, 1),
            (3, "", 2, 2),
            (3, "", 2, 2),
            (3, "two sites\n", 3, 1),
            (None, "two sites\nlocal motto", 3, 1),
            (4, "two sites\n\nend", 50_003, 50_000),
            (5, "", 0, 0),
            (6, "", 0, 0),
        ]
    )


def test_documents_without_boilerplate_are_unchanged(spark):
    docs_df = with_clashing_columns(
        spark.createDataFrame([(1, text, "a") for text in EDGE_CASE_TEXTS], SCHEMA)
    )
    assert to_sorted_tuples(remove_boilerplate(docs_df).collect()) == to_sorted_tuples(
        docs_df.collect()
    )


def test_site_counts_are_exact_near_threshold_and_approximate_otherwise(spark):
    site_counts = [20, 497, 498, 499, 500, 501, 502, 3000]
    rows = [
        (site, "\n".join(f"on {n}" for n in site_counts if site < n), f"site {site}")
        for site in range(3000)
    ]
    boilerplate_rows = find_boilerplate_lines(
        spark.createDataFrame(rows, SCHEMA), min_sites=500, sketch_bits=6
    ).collect()
    site_count_by_hash = {
        hashlib.md5(f"on {n}".encode()).digest(): n for n in site_counts
    }
    actual = {
        site_count_by_hash[bytes(row.line_hash)]: (
            row.n_sites if row.is_exact else "estimated"
        )
        for row in boilerplate_rows
    }
    assert actual == {500: 500, 501: 501, 502: 502, 3000: "estimated"}
