"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, estimated from shared counts.

Both models back off from the bigram to the word's continuation count, and then to the word's stem, so an unseen
inflection or misspelling is scored from words with the same stem. Continuation counts are used at every order: a
bigram counts once per distinct preceding word, so duplicate texts and repeated lines do not inflate the counts.

Independently estimated models would differ by chance on every rare n-gram, and that noise would outweigh the few
informative words. Instead, the counts of both classes are pooled and discounted together, and each model gets its
class's share of every count. An n-gram keeps the share predicted by its backoff unless its own counts show that it
is typical of one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, zeroifnull

from outlay.llm.blocks import mix64, row_sums, iter_text_blocks
from outlay.llm.broadcasts import broadcast_table
from outlay.llm.rows import select_utf8_texts
from outlay.llm.words import ALPHANUMERIC_TABLE, Words, split_words
from outlay.operators.joins import skew_safe_lookup
from outlay.operators.shaping import alias_columns
from outlay.sources.workspace import checkpoint, checkpoint_with_metrics, materialize

STEM_BYTES = 6
# Odds multiplier for an n-gram that is typical of a class, and the prior fraction of such n-grams per class.
TYPICAL_ODDS = 50.0
TYPICAL_SHARE = 0.01

# With a discount of one, all of a singleton n-gram's mass goes to its backoff, so it needs no table entry.
_DISCOUNT = 1
_START_OF_TEXT = 0

# Executor-side lookup function that maps keys to (toxic, ordinary) rows.
_LookupTable = Callable[[np.ndarray], np.ndarray]


def _hash_stems(words: Words) -> np.ndarray:
    return mix64(words.beginnings(STEM_BYTES)).view(np.int64)


def _previous_word_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the hash of each word's predecessor within the same text."""
    shifted = np.append(_START_OF_TEXT, hashes)
    shifted[bounds] = _START_OF_TEXT
    return shifted[:-1]


class ClassModels(NamedTuple):
    """Broadcast lookup tables for both models. P(word | previous) = bigram + backoff(previous) * (word + stem)."""

    bigram: _LookupTable
    backoff: _LookupTable
    word: _LookupTable
    stem: _LookupTable

    def log_likelihoods(self, texts: pa.BinaryArray) -> dict[str, np.ndarray]:
        """Return each text's word count and natural log-likelihood under each model.

        As in training, repeats are ignored: bigrams are deduplicated within each text. This prevents repeated filler
        from amplifying a chance difference or diluting toxic content.
        """
        words = split_words(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes().view(np.int64)
        bounds = words.bounds
        previous = _previous_word_hashes(hashes, bounds)
        bigrams = previous ^ (hashes >> 1)
        is_first = ~pd.Index(
            bigrams + np.repeat(np.arange(len(texts)), np.diff(bounds))
        ).duplicated()
        lower_order = self.word(hashes) + self.stem(_hash_stems(words))
        log_probs = np.log(self.bigram(bigrams) + self.backoff(previous) * lower_order)
        toxic, ordinary = (
            row_sums(class_log_probs * is_first, bounds)
            for class_log_probs in log_probs.T
        )
        return {
            "n_words": row_sums(is_first, bounds),
            "toxic_ll": toxic,
            "ordinary_ll": ordinary,
        }


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes().view(np.int64)
        bounds = words.bounds
        previous = _previous_word_hashes(hashes, bounds)
        before_previous = _previous_word_hashes(previous, bounds).astype(np.int32)
        labels = np.repeat(block["toxic"].to_numpy(), np.diff(bounds))
        columns = [before_previous, previous, hashes, _hash_stems(words), labels]
        yield pa.record_batch(columns, ["before", "previous", "word", "stem", "toxic"])


def _count_continuations(higher_order: DataFrame, *keys: str) -> DataFrame:
    """Return (keys, count, toxic). Each higher-order row counts once, split proportionally between the classes."""
    toxic_count = F.sum(col("toxic") / col("count"))
    return higher_order.groupBy(*keys).agg(
        F.count("*").alias("count"), toxic_count.alias("toxic")
    )


def _toxic_odds(prior_odds: Column) -> Column:
    """Estimate a row's toxic-class odds from its ``count``, its ``toxic`` count and the odds its backoff predicts.

    Uses the posterior mean class share over three hypotheses: as predicted, typically toxic or typically ordinary.
    """
    hypotheses = [
        (1 - 2 * TYPICAL_SHARE, prior_odds),
        (TYPICAL_SHARE, prior_odds * TYPICAL_ODDS),
        (TYPICAL_SHARE, prior_odds / TYPICAL_ODDS),
    ]
    log_likelihoods = [
        col("toxic") * log(odds) - col("count") * log1p(odds) for _, odds in hypotheses
    ]
    max_ll = greatest(*log_likelihoods)
    ordinary_shares = [
        prior * exp(ll - max_ll) / (1 + odds)
        for (prior, odds), ll in zip(hypotheses, log_likelihoods, strict=True)
    ]
    return sum(
        share * odds
        for share, (_, odds) in zip(ordinary_shares, hypotheses, strict=True)
    ) / sum(ordinary_shares)


def _split_mass_by_class(mass: Column, odds_column: str) -> list[Column]:
    """Split a pooled mass into ``toxic`` and ``ordinary`` columns according to the odds."""
    odds = col(odds_column)
    return [
        (mass * odds / (1 + odds)).alias("toxic"),
        (mass / (1 + odds)).alias("ordinary"),
    ]


def _build_lower_order_tables(
    words: DataFrame, stems: DataFrame, base_odds: float, max_rows: int
) -> list[_LookupTable]:
    """Build the word and stem tables. A stem's discount mass is split evenly over its words and one unknown word."""
    metrics = {name: zeroifnull(F.sum(name)) for name in ("toxic", "ordinary")}
    count = col("count")
    repeated_words = words.where(count > _DISCOUNT)
    word_masses, word_sums = checkpoint_with_metrics(
        repeated_words.select("word", *_split_mass_by_class(count - _DISCOUNT, "odds")),
        **metrics,
    )
    stem_masses, stem_sums = checkpoint_with_metrics(
        stems.select("stem", count, *_split_mass_by_class(count * _DISCOUNT, "odds")),
        **metrics,
    )
    unknown_mass = {
        "toxic": base_odds / (1 + base_odds),
        "ordinary": 1 / (1 + base_odds),
    }
    totals = {
        name: word_sums[name] + stem_sums[name] + unknown_mass[name] for name in metrics
    }
    word_terms = word_masses.select(
        "word", *[col(name) / total for name, total in totals.items()]
    )
    stem_terms = stem_masses.select(
        "stem", *[col(name) / (count + 1) / total for name, total in totals.items()]
    )
    return [
        broadcast_table(word_terms, [0, 0], max_rows),
        broadcast_table(
            stem_terms,
            [unknown_mass[name] / total for name, total in totals.items()],
            max_rows,
        ),
    ]


def _build_bigram_tables(
    bigrams: DataFrame, words: DataFrame, base_odds: float, max_rows: int
) -> list[_LookupTable]:
    """Build the bigram and context backoff tables. A context without an entry has a backoff weight of 1."""
    word_odds = words.select("word", "odds")
    contexts = bigrams.groupBy("previous").agg(
        F.count("*").alias("followers"), F.max("count").alias("highest")
    )
    contexts = contexts.where(col("highest") > _DISCOUNT)
    contexts = skew_safe_lookup(
        contexts, word_odds.toDF("previous", "context_odds"), ["previous"]
    )
    contexts = checkpoint(contexts.fillna({"context_odds": base_odds}))
    repeated_bigrams = skew_safe_lookup(
        skew_safe_lookup(bigrams.where(col("count") > _DISCOUNT), word_odds, ["word"]),
        contexts,
        ["previous"],
    )
    repeated_bigrams = repeated_bigrams.withColumn(
        "odds", _toxic_odds(col("odds") * col("context_odds") / base_odds)
    )
    bigram_masses = checkpoint(
        repeated_bigrams.select(
            "previous", "word", *_split_mass_by_class(col("count") - _DISCOUNT, "odds")
        )
    )
    backoff_masses = contexts.select(
        "previous", *_split_mass_by_class(col("followers") * _DISCOUNT, "context_odds")
    )
    masses = bigram_masses.unionByName(backoff_masses, allowMissingColumns=True)
    totals = masses.groupBy("previous").agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary")
    )
    with_totals = skew_safe_lookup(masses, totals, ["previous"])
    terms = ("toxic / all_toxic", "ordinary / all_ordinary")
    bigram_key = "previous ^ (word >> 1)"
    return [
        broadcast_table(
            with_totals.where("word IS NOT NULL").selectExpr(bigram_key, *terms),
            [0, 0],
            max_rows,
        ),
        broadcast_table(
            with_totals.where("word IS NULL").selectExpr("previous", *terms),
            [1, 1],
            max_rows,
        ),
    ]


def fit_class_models(examples: DataFrame, most_words: int) -> ClassModels:
    """Fit both models on documents with an int ``toxic`` label (0 or 1). ``most_words`` bounds their word count."""
    schema = "before int, previous long, word long, stem long, toxic int"
    occurrences = select_utf8_texts(examples, "toxic").mapInArrow(
        _extract_trigrams, schema
    )
    trigrams = _count_continuations(
        occurrences.withColumn("count", lit(1)), "before", "previous", "word", "stem"
    )
    bigrams = materialize(
        _count_continuations(trigrams, "previous", "word", "stem")
    ).rows

    metrics = {name: zeroifnull(F.sum(name)) for name in ("count", "toxic")}
    words, totals = checkpoint_with_metrics(
        _count_continuations(bigrams, "word", "stem"), **metrics
    )
    base_odds = (totals["toxic"] + 1) / (totals["count"] - totals["toxic"] + 1)
    stems = words.groupBy("stem").agg(
        F.count("*").alias("words"), *alias_columns(metrics)
    )
    stems = checkpoint(
        stems.select(
            "stem",
            _toxic_odds(lit(base_odds)).alias("odds"),
            col("words").alias("count"),
        )
    )
    words = checkpoint(
        skew_safe_lookup(words, stems.drop("count"), ["stem"]).withColumn(
            "odds", _toxic_odds(col("odds"))
        )
    )
    bigram, backoff = _build_bigram_tables(bigrams, words, base_odds, most_words)
    return ClassModels(
        bigram, backoff, *_build_lower_order_tables(words, stems, base_odds, most_words)
    )
