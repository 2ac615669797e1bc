"""Small test corpora. All texts, addresses and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "lo", "mi", "né", "su", "ter", "vo"], repeat=3)
]
INSULTS = ["grobnik", "snarfle", "wuzzock"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "one",
    "ONE",
    "İ ß 😀 Σ x\x00y",
    "w" * 100_000,
    "w" * 100_001,
    "two\x0bwords\r\n",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMN_NAMES = "text_hash serial document kept score count rows spans positions host toxic key a.b".split()


def random_text(seed: object, n_words: int) -> str:
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns with clashing names, which an operator must neither use nor drop."""
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in CLASHING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def to_sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples and sort them in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
