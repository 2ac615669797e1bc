"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so later stages neither process toxic documents nor keep one as a duplicate group's
representative. Exact deduplication precedes the more expensive near-duplicate detection, and the remaining documents
are decontaminated against the benchmark. Each stage's output is written to Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.llm.decontamination import drop_contaminated
from outlay.llm.exact_dedup import drop_exact_duplicates
from outlay.llm.jaccard_join import drop_near_duplicates
from outlay.llm.queries import fit_on_training_labels, pack_documents
from outlay.sources.tables import dataset_path, read_table
from outlay.sources.workspace import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the ``labels`` table. Keep all if none is toxic."""
    return fit_on_training_labels(spark, docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids and positions. Null or empty text yields only an end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Stage outputs are kept in ``output_dir``, a new directory, if given."""
    stages_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(dataset_path(stages_dir, name))
        docs = read_table(spark, stages_dir, name)
    return docs
