"""Boilerplate removal: drop lines that appear on many distinct sites.

Repetition within one site does not make a line boilerplate, whereas a line shared by many sites is typically a cookie
notice or a licence. Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches are merged within
each task and then across tasks, so very common lines cause no skew. Exact distinct counts are computed only for lines
whose estimate is too close to the threshold to be reliable.

Lines are split on ``\\n`` and compared after trimming spaces, tabs and carriage returns. Blank lines are never
boilerplate. A null site does not add to a line's site count, but its documents are still cleaned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from outlay.llm.rows import (
    ROW_KEY,
    row_key_columns,
    text_or_empty,
    unwrap_with_text,
    wrap_documents,
)
from outlay.operators.joins import skew_safe_lookup
from outlay.operators.shaping import top_level
from outlay.sources.workspace import materialize

MIN_SITES = 5
SKETCH_BITS = 10
# An estimate is trusted if it differs from the threshold by more than this many standard errors plus one site.
MARGIN_STD_ERRORS = 6


def _extract_line_occurrences(docs: DataFrame, site_column: str) -> DataFrame:
    """Materialize (doc_id, text_hash, site, position, line_hash) for every non-blank line."""
    keyed = docs.select(
        *row_key_columns(),
        top_level(site_column).cast("string").alias("site"),
        text_or_empty().alias("text"),
    )
    lines = keyed.select(
        *ROW_KEY, "site", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(" \t\r"))
    return materialize(
        lines.filter(trimmed != "")
        .withColumn("line_hash", unhex(md5(trimmed)))
        .drop("line")
    ).rows


def _find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return (line_hash, n_sites, is_exact) for lines that appear on at least ``min_sites`` sites."""
    margin = 1 + min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    approx_counts = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg(site_hash, sketch_bits)).alias("n_sites")
    )
    candidates = materialize(
        approx_counts.filter(col("n_sites") >= min_sites - margin)
    ).rows
    is_above_margin = col("n_sites") > min_sites + margin
    borderline = skew_safe_lookup(
        occurrences,
        candidates.filter(~is_above_margin).select("line_hash"),
        ["line_hash"],
        "left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def find_boilerplate_lines(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return (line_hash, n_sites, is_exact) for each boilerplate line. The hash is the MD5 of the trimmed line."""
    return _find_cross_site_lines(
        _extract_line_occurrences(docs, site_column), min_sites, sketch_bits
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the sorted ``positions`` in linear time. Return null if ``positions`` is null."""
    starts = array_prepend(transform(positions, lambda position: position + 1), 0)

    def drop_positions(lines: Column) -> Column:
        ends = array_append(positions, size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    remaining_lines = transform(array(split(text, "\n")), drop_positions)[0]
    return when(positions.isNotNull(), array_join(remaining_lines, "\n"))


def _with_boilerplate_removals(
    docs: DataFrame, site_column: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Wrap documents and add boilerplate line ``positions`` and the ``remaining`` text, both null if unchanged."""
    occurrences = _extract_line_occurrences(docs, site_column)
    boilerplate = skew_safe_lookup(
        occurrences,
        _find_cross_site_lines(occurrences, min_sites, sketch_bits).select("line_hash"),
        ["line_hash"],
        "left_semi",
    )
    removals = boilerplate.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("position")).alias("positions")
    )
    joined = skew_safe_lookup(wrap_documents(docs), removals, ROW_KEY)
    return joined.withColumn(
        "remaining", _remove_lines(col("document.text"), col("positions"))
    )


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return all rows with boilerplate lines removed. An all-boilerplate text becomes empty; null stays null."""
    return unwrap_with_text(
        _with_boilerplate_removals(docs, site_column, min_sites, sketch_bits),
        "remaining",
    )


def boilerplate_report(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return (doc_id, text, n_lines, n_removed) per row: the cleaned text and its original and removed line counts."""
    original = coalesce("document.text", lit(""))
    return _with_boilerplate_removals(docs, site_column, min_sites, sketch_bits).select(
        "doc_id",
        coalesce("remaining", original).alias("text"),
        when(original == "", 0)
        .otherwise(size(split(original, "\n")))
        .cast("bigint")
        .alias("n_lines"),
        zeroifnull(array_size("positions")).cast("bigint").alias("n_removed"),
    )
