import base64
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from outlay.llm.adaptive_ppm import adaptive_code_lengths
from outlay.llm.likelihood import fit_unigram, log_likelihoods
from outlay.llm.ppm import fit_ppm
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
)

TRAINING_TEXTS = [
    *(random_text(number, 60) for number in range(20)),
    "Abracadabra",
    "Abracadabra",
    None,
    "",
]
ROWS_TO_SCORE = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *TRAINING_TEXTS[:3],
            random_text("new", 3000),
            "ABRAcadabrum",
        ]
    ),
    (None, "kalo"),
    (0, None),
]


def context_symbol_pairs(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return [(data[pos - order : pos], data[pos]) for pos in range(order, len(data))]


def update_context_counts(trie, context, symbol):
    for start in range(len(context) + 1):
        trie[context[start:]][symbol] += 1


def probability(trie, context, symbol):
    """Compute a symbol's probability under PPM-C with exclusion, backing off one context at a time."""
    escape_prob, excluded = 1.0, set()
    for symbol_counts in filter(
        None, (trie.get(context[start:]) for start in range(len(context) + 1))
    ):
        denominator = sum(
            count
            for candidate, count in symbol_counts.items()
            if candidate not in excluded
        ) + len(symbol_counts)
        if symbol in symbol_counts:
            return escape_prob * symbol_counts[symbol] / denominator
        escape_prob *= len(symbol_counts) / denominator
        excluded |= symbol_counts.keys()
    return escape_prob / (256 - len(excluded))


def reference_ppm(order):
    trie = defaultdict(Counter)
    for text in TRAINING_TEXTS:
        for event in context_symbol_pairs(text, order):
            update_context_counts(trie, *event)

    def log10p(text):
        return sum(
            n * math.log10(probability(trie, *event))
            for event, n in Counter(context_symbol_pairs(text, order)).items()
        )

    return log10p


def reference_adaptive_bits(text, order):
    trie, bits = defaultdict(Counter), 0.0
    for event in context_symbol_pairs(text, order):
        bits -= math.log2(probability(trie, *event))
        update_context_counts(trie, *event)
    return bits


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize(
    ("either_plan", "order", "keys"),
    [("broadcast", 4, 10**6), ("shuffled", 2, 20)],
    indirect=["either_plan"],
)
def test_log_likelihoods_match_reference_for_broadcast_and_shuffle_plans(
    spark, either_plan, order, keys
):
    training_df = with_clashing_columns(
        create_documents_df(spark, enumerate(TRAINING_TEXTS))
    )
    models = {"words": fit_unigram(training_df), "bytes": fit_ppm(training_df, order)}
    rows = log_likelihoods(
        with_clashing_columns(create_documents_df(spark, ROWS_TO_SCORE)), models, keys
    ).collect()
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    log10p = reference_ppm(order)
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS_TO_SCORE
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        tokens = reference_tokenize(text := dict(ROWS_TO_SCORE)[row.doc_id])
        unigram_log10p = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert tuple(row.words) == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(unigram_log10p),
        )
        assert row.bytes.log10p == pytest.approx(log10p(text))


def test_ppm_probabilities_sum_to_one_per_context(spark):
    model = fit_ppm(create_documents_df(spark, enumerate(TRAINING_TEXTS)), order=3)
    contexts = [b"abr", b"zbr", b"zzz", b"\xff\xff\xff"]
    keys = [
        (int.from_bytes(context + bytes([symbol]), "little"),)
        for context in contexts
        for symbol in range(256)
    ]
    scored_df = model.price(spark.createDataFrame(keys, "key long"))
    totals_df = scored_df.groupBy(col("key") % 256**3).agg(
        F.sum(F.pow(lit(10), "log10p"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_ppm_fit_on_empty_corpus_uses_eight_bits_per_byte_and_end_marker(spark):
    [row] = log_likelihoods(
        create_documents_df(spark, [(1, "é")]),
        {"ppm": fit_ppm(create_documents_df(spark, []))},
    ).collect()
    assert tuple(row.ppm) == (3, 0, pytest.approx(-3 * math.log10(256)))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_adaptive_code_lengths_match_reference(spark, order):
    rows = adaptive_code_lengths(
        with_clashing_columns(create_documents_df(spark, ROWS_TO_SCORE)), order
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS_TO_SCORE
    )
    for row in rows:
        text = dict(ROWS_TO_SCORE)[row.doc_id]
        assert (row.n_events, row.bits) == (
            len(context_symbol_pairs(text, order)),
            pytest.approx(reference_adaptive_bits(text, order)),
        )


def test_adaptive_bits_per_symbol_are_lowest_for_repetitive_text_and_highest_for_noise(
    spark,
):
    texts = [
        "buy now " * 500,
        random_text(1, 500),
        base64.b85encode(random.Random(1).randbytes(3000)).decode(),
    ]
    scored_df = adaptive_code_lengths(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    repetitive_rate, prose_rate, noise_rate = (
        row.bits / row.n_events for row in scored_df.collect()
    )
    assert 10 * repetitive_rate < prose_rate < noise_rate / 2
    assert adaptive_code_lengths(create_documents_df(spark, [])).collect() == []
