"""Helpers for joining operator decisions back to the full document rows.

Operators work on narrow projections of the documents. Ids may be null or duplicated, so the join key combines the id
with a hash of the text. Rows that match on both get the same decision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from outlay.operators.joins import null_safe_join, fits_broadcast, skew_safe_lookup
from outlay.operators.shaping import top_level
from outlay.sources.workspace import (
    checkpoint_with_metrics,
    materialize,
    get_shuffle_partitions,
)

ROW_KEY = ["doc_id", "text_hash"]
_DECISION_ROW_BYTES = 64


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(top_level(column).cast("string"), lit(""))


def row_key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``ROW_KEY`` columns."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_utf8_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the input for document-scanning tasks: the row key, ``extra_columns`` and the text as UTF-8 bytes."""
    return docs.select(
        *row_key_columns(), *extra_columns, text_or_empty().cast("binary").alias("text")
    )


def checkpoint_with_serial(df: DataFrame) -> DataFrame:
    """Add a unique bigint ``serial`` and materialize the result so that the values are stable after executor loss."""
    return materialize(df.withColumn("serial", monotonically_increasing_id())).rows


def mark_survivors(
    df: DataFrame, group_keys: Sequence[str], largest_id: bool
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows with a ``serial``, marking exactly one survivor per group.

    The survivor has the largest id if ``largest_id`` is set, otherwise the smallest. Null ids always rank last, and
    ties are broken by ``serial``.
    """
    id_order = bitwise_not("doc_id") if largest_id else col("doc_id")
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        id_order.alias("preference"),
        "doc_id",
        "serial",
    )
    groups = df.groupBy(*group_keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    survivor = coalesce("keeper", sort_key)
    output_columns = {
        "keep_id": survivor["doc_id"],
        "group_size": coalesce("group_size", lit(1)),
        "kept": survivor["serial"] == col("serial"),
    }
    return (
        skew_safe_lookup(df, groups.filter("group_size > 1"), group_keys)
        .withColumns(output_columns)
        .drop("keeper")
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the row key and nest the original columns in a ``document`` struct to avoid column name collisions."""
    return docs.select(
        *row_key_columns(), struct(*map(top_level, docs.columns)).alias("document")
    )


def unwrap_documents(
    df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse :func:`wrap_documents`, applying ``overrides`` only to columns that exist in the documents."""
    column_names, overrides = df.schema["document"].dataType.names, overrides or {}
    return df.select(
        *[
            overrides.get(name, col("document")[name]).alias(name)
            for name in column_names
        ]
    )


def unwrap_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Reverse :func:`wrap_documents`, updating ``text`` and ``n_chars`` from ``text_column`` where it is not null."""
    overrides = {
        "text": coalesce(text_column, "document.text"),
        "n_chars": coalesce(length(text_column), "document.n_chars"),
    }
    return unwrap_documents(df, overrides)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose row key is in ``rejected``. Avoids shuffling ``docs`` if the keys can be broadcast."""
    return unwrap_documents(
        skew_safe_lookup(
            wrap_documents(docs),
            rejected.select(*ROW_KEY).distinct(),
            ROW_KEY,
            "left_anti",
        )
    )


def filter_survivors(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as ``kept`` in ``decisions``, deduplicated by row key.

    ``decisions`` must have one row for each row of ``docs``.
    """
    by_key = decisions.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    excluded_keys, metrics = checkpoint_with_metrics(
        by_key.filter(~col("kept") | (col("rows") > 1)),
        keys=count("*"),
        repeated=count_if("kept"),
    )
    wrapped_docs = wrap_documents(docs)
    if fits_broadcast(metrics["keys"] * _DECISION_ROW_BYTES):
        survivors = null_safe_join(
            wrapped_docs, broadcast(excluded_keys), ROW_KEY, "left_anti"
        )
    else:
        # Hot keys are duplicated and therefore always excluded, so their rows can be dropped before the shuffle.
        hot_keys = excluded_keys.orderBy(desc("rows")).limit(
            get_shuffle_partitions(docs.sparkSession)
        )
        survivors = null_safe_join(
            null_safe_join(wrapped_docs, broadcast(hot_keys), ROW_KEY, "left_anti"),
            excluded_keys,
            ROW_KEY,
            "left_anti",
        )
    if metrics["repeated"]:
        duplicates = skew_safe_lookup(
            wrapped_docs, excluded_keys.filter("kept"), ROW_KEY, "left_semi"
        )
        survivors = survivors.unionByName(duplicates.dropDuplicates(ROW_KEY))
    return unwrap_documents(survivors)
