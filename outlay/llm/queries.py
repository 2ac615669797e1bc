"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``labels`` (doc_id, toxic)
and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from outlay.llm import toxicity, warc
from outlay.llm.decontamination import find_contamination
from outlay.llm.exact_dedup import find_exact_duplicates
from outlay.llm.identifiers import IDENTIFIER_RULES
from outlay.llm.jaccard_join import find_near_duplicates
from outlay.llm.likelihood import fit_unigram, log_likelihoods
from outlay.llm.line_dedup import boilerplate_report
from outlay.llm.packing import pack_texts
from outlay.llm.personal_data import find_personal_data
from outlay.llm.ppm import fit_ppm
from outlay.llm.site_templates import extract_main_text
from outlay.llm.tokenization import build_text_encoder
from outlay.sources.tables import read_table
from outlay.sources.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` is in the given fold. CRC32 makes the split portable; null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, using revisit records for duplicate payloads, then read back and summarize each record."""
    archive_dir = output_dir or create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    fields = col("fields")
    content_length = col("http_fields")["content-length"].cast("bigint")
    return warc.read_archives(spark, archive_dir).select(
        fields[warc.PAGE_ID].cast("bigint").alias("page_id"),
        when(col("record_type") == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        fields[warc.REFERS_TO_PAGE_ID].cast("bigint").alias("refers_to"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, with a checksum per chunk. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_texts(
        docs,
        build_text_encoder(
            docs.sparkSession, tokenizer_path, END_OF_DOCUMENT, word_by_word=True
        ),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the 2048-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the ``labels`` table, holding out a quarter of the labels for evaluation."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it would be rejected."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_on_training_labels(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in five or more sources."""
    return boilerplate_report(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. The counts and digest cover seed spans; ``spans`` also includes discovered spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.is_seed)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_seed_spans, IDENTIFIER_RULES),
        sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 10)
    train_docs = docs.filter(~is_held_out)
    baseline = fit_unigram(train_docs)
    return log_likelihoods(
        docs, {"baseline": baseline, "ppm": fit_ppm(train_docs)}
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("baseline.n_events").alias("n_tokens"),
        col("baseline.n_known"),
        lit(baseline.total).cast("bigint").alias("train_tokens"),
        col("baseline.log10p").alias("base_score"),
        col("ppm.log10p").alias("score"),
        (-col("ppm.log10p") / math.log10(2) / col("ppm.n_events")).alias(
            "bits_per_byte"
        ),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


QUERIES = (
    page_texts,
    archive_round_trip,
    packed_pieces,
    toxicity_scores,
    benchmark_overlap,
    near_duplicate_classes,
    texts_without_boilerplate,
    personal_data_spans,
    language_model_scores,
    exact_duplicate_groups,
)
