"""The insults in these tests are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from outlay.llm import toxicity
from outlay.llm.kneser_ney import fit_class_models
from outlay.llm.toxicity import THRESHOLD, fit_toxicity
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    to_sorted_tuples,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    for index in rng.sample(range(n_words), n_words // 25):
        words[index] = rng.choice(INSULTS) + rng.choice(["", "s", "ish", "ed", "y"])
    return " ".join(words)


TRAINING_ROWS = [
    (n, generate_toxic_text(n, 100) if n % 5 == 0 else random_text(n, 100))
    for n in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, TRAINING_ROWS * 2))
    return fit_toxicity(
        docs_df, with_clashing_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )


def test_classifies_unseen_texts_of_any_length_including_unseen_inflections(
    spark, model
):
    toxic_texts = [generate_toxic_text(1000 + n, n) for n in (50, 100, 400, 50_000)] + [
        random_text(1, 60) + " GROBNIKIEST, snarfleful!"
    ]
    clean_texts = [
        random_text(2000 + n, n) for n in (1, 50, 400, 50_000)
    ] + EDGE_CASE_TEXTS
    scores = dict(
        model.score(create_documents_df(spark, enumerate(toxic_texts + clean_texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] >= THRESHOLD for n in range(len(scores))] == [True] * len(
        toxic_texts
    ) + [False] * len(clean_texts)
    assert all(0 <= score <= 1 for score in scores.values())


def test_repeated_filler_causes_no_false_negatives_or_false_positives(spark, model):
    texts = [
        generate_toxic_text(1, 100) + " kakaka" * 20_000,
        *(f"{word} " * 500 for word in VOCABULARY),
    ]
    rejected_df = model.score(create_documents_df(spark, enumerate(texts))).filter(
        col("score") >= THRESHOLD
    )
    assert [row.doc_id for row in rejected_df.collect()] == [0]


def test_drop_toxic_filters_rows_independently_of_doc_id(spark, model):
    clean_rows = [
        (1, random_text(1, 50)),
        (1, random_text(1, 50)),
        (None, None),
        (None, ""),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                (1, generate_toxic_text(7, 100)),
                (None, generate_toxic_text(8, 100)),
            ],
        )
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows)


def test_next_word_probabilities_sum_to_one_for_both_class_models(spark):
    vocabulary = ["alphas", "alphase", "betaxx", "gammaz", "grobnik"]
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(vocabulary[: 4 + n % 2], k=6)), n % 2)
        for n in range(12)
    ]
    models = fit_class_models(
        spark.createDataFrame(rows, "doc_id long, text string, toxic int"),
        most_words=100,
    )
    next_words = [
        *vocabulary,
        *{word[:6] + "unseen" for word in vocabulary},
        "unknownstem",
    ]
    for context in ("", "alphas", "grobnik", "unknownstem"):
        log_likelihoods = models.log_likelihoods(
            pa.array(
                [context, *(f"{context} {word}" for word in next_words)], pa.binary()
            )
        )
        for name in ("toxic_ll", "ordinary_ll"):
            assert np.exp(
                log_likelihoods[name][1:] - log_likelihoods[name][0]
            ).sum() == pytest.approx(1)


def test_training_sample_respects_row_and_byte_limits_per_class(spark):
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    docs_df = create_documents_df(
        spark, [*TRAINING_ROWS, *((n % 300, f"more text {n}") for n in range(3000))]
    )
    examples_df, toxic_fraction = toxicity._sample_examples(
        docs_df, labels_df, max_examples=40, max_bytes=2000
    )
    class_sizes = (
        examples_df.groupBy("toxic")
        .agg(count("*"), F.sum(octet_length("text")))
        .collect()
    )
    assert (
        toxic_fraction == 0.2
        and len(class_sizes) == 2
        and all(
            row_count <= 40 and byte_count <= 2000
            for _, row_count, byte_count in class_sizes
        )
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_that_class(spark, label):
    docs_df = create_documents_df(spark, TRAINING_ROWS[:20])
    scored_df = fit_toxicity(
        docs_df, spark.createDataFrame([(n, label) for n in range(10)], LABELS_SCHEMA)
    ).score(docs_df)
    assert {row.score for row in scored_df.collect()} == {label}
