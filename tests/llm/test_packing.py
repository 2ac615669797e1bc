import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from outlay.llm import tokenization
from outlay.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_tokens,
    plan_windows,
)
from outlay.llm.tokenization import build_text_encoder, tokenize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    random_text,
    with_clashing_columns,
)

TOKENS_SCHEMA = "doc_id long, ids binary"


def decode_token_ids(raw_bytes):
    return np.frombuffer(raw_bytes, "<u4").tolist()


def create_tokens_df(spark, lengths):
    rows = [
        (doc_id, np.arange(length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    return spark.createDataFrame(rows, TOKENS_SCHEMA)


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        counts, capacity = {
            length: rng.randrange(4) for length in rng.sample(range(1, 40), 4)
        }, rng.randrange(90)
        sums = (
            np.dot(list(counts), quantities)
            for quantities in product(*(range(count + 1) for count in counts.values()))
        )
        subset = solve_subset_sum(counts, capacity)
        assert subset <= Counter(counts)
        assert sum(subset.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_plan_windows_finds_exact_packing_missed_by_first_fit_for_large_counts():
    patterns, leftovers = plan_windows(
        {5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, capacity=10, max_slack=0
    )
    assert {sum(pattern.pieces.elements()) for pattern in patterns} == {
        10
    } and not leftovers
    assert sum(pattern.repeats for pattern in patterns) == 2 * 10**12


@pytest.mark.parametrize(
    "lengths",
    [random.Random(2).choices(range(1, 150), k=300) + [64, 128, 5000], [40] * 100],
    ids=["mixed", "ties"],
)
def test_packs_each_token_once_and_respects_max_slack_except_in_last_sequence(
    spark, either_plan, lengths
):
    pieces = pack_tokens(
        with_clashing_columns(create_tokens_df(spark, lengths)),
        capacity=64,
        max_slack=2,
    ).collect()
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(ids_by_doc[piece.doc_id]),
            lengths[piece.doc_id],
        )
        ids_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(decode_token_ids(piece.ids)),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert ids_by_doc == {
        doc_id: list(range(length)) for doc_id, length in enumerate(lengths)
    }
    assert all(
        62 <= sequence_lengths[sequence_id] <= 64
        for sequence_id in range(len(sequence_lengths) - 1)
    )


def test_packs_null_and_duplicate_rows_and_pads_unless_length_is_power_of_two(spark):
    token_bytes = np.array([7, 8, 9], "<u4").tobytes()
    tokens_df = spark.createDataFrame(
        [(None, token_bytes), (1, token_bytes), (1, token_bytes), (2, None), (3, b"")],
        TOKENS_SCHEMA,
    )
    padded_rows, split_rows = (
        assemble_sequences(pack_tokens(tokens_df, 8, slack), 8, pad_id=5)
        .orderBy("sequence_id")
        .collect()
        for slack in (8, 0)
    )
    assert [decode_token_ids(row.ids) for row in padded_rows] == [
        [7, 8, 9, 7, 8, 9, 5, 5],
        [7, 8, 9, 5, 5, 5, 5, 5],
    ]
    assert [(decode_token_ids(row.ids), row.offsets) for row in split_rows] == [
        ([7, 8, 9, 7, 8, 9, 7, 8], [0, 3, 6]),
        ([9], [0]),
    ]


@pytest.mark.parametrize(
    ("vocabulary", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_reference_tokenizer_when_cache_overflows(
    spark, monkeypatch, vocabulary, word_by_word
):
    monkeypatch.setattr(tokenization, "CACHED_WORDS", 64)
    monkeypatch.setattr(tokenization, "CACHED_TOKENS", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(3)
    symbols = [
        *"aZé1 .,!?;:'\n\t\x0b\x1c ̸́=<",
        "'s",
        "'ll",
        "<|endoftext|>",
        "Σ",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 90_000),
        *("".join(rng.choices(symbols, k=60)) for _ in range(300)),
    ]
    tokens_df = tokenize(
        create_documents_df(spark, enumerate(texts)),
        build_text_encoder(spark, path, 1, word_by_word),
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert to_sorted_tuples(
        (row.doc_id, decode_token_ids(row.ids)) for row in tokens_df.collect()
    ) == to_sorted_tuples(enumerate(expected))
