import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from outlay.llm import jaccard_join, shingle_sets
from outlay.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_sets,
)
from outlay.llm.prefix_signatures import PrefixScheme
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    to_sorted_tuples,
    random_text,
    with_clashing_columns,
)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(VOCABULARY, k=1)
    return " ".join(words)


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1)) if words
    )


def brute_force_components(rows):
    """Return (doc_id, n_shingles, component_id) for each row using an all-pairs comparison."""
    sets = [extract_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * (
            len(sets[a]) + len(sets[b]) - len(sets[a] & sets[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        {
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        }
        - {None}
        for label in labels
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids, strict=True)
    ]


def build_corpus():
    rng = random.Random(5)
    passage = random_text("passage", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f g h",
        "A b c d e f g",
        "a b c d e f",
        random_text("long", 20_000),
    ]
    texts += [
        apply_random_edits(texts[-1], rng, 300),
        *(f"{passage} {random_text(n, n)}" for n in range(0, 60, 2)),
    ]
    for seed in range(12):
        variants = [random_text(seed, rng.choice([12, 35, 70, 140]))]
        for _ in range(14):
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randrange(5))
            )
        texts += variants
    rng.shuffle(texts)
    duplicate_or_null_id_rows = [
        (3, texts[3]),
        (3, "same id, other text"),
        (None, texts[7]),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(texts), *duplicate_or_null_id_rows]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_always_share_a_signature_within_size_bounds(threshold):
    rng = random.Random(7)
    scheme = PrefixScheme(threshold, class_limits=(1, 2))

    def compute_signatures(tokens, frequency):
        sorted_tokens = sorted(tokens, key=lambda token: (frequency[token], token))
        return scheme.signatures(
            len(tokens),
            np.array(sorted_tokens),
            np.array([frequency[token] for token in sorted_tokens]),
        )

    for _ in range(1500):
        union = [rng.getrandbits(64) - 2**63 for _ in range(rng.randint(1, 70))]
        frequency = dict(
            zip(
                union,
                rng.choices(
                    [1, 2, 3], [rng.random() ** 3 for _ in range(3)], k=len(union)
                ),
            )
        )
        union.sort(
            key=lambda token: (
                (frequency[token], token) if len(union) % 2 else rng.random()
            )
        )
        n_unshared = len(union) - scheme.least_overlap(len(union))
        split_index = rng.randint(0, n_unshared)
        x, y = union[:split_index] + union[n_unshared:], union[split_index:]
        x_signatures, y_signatures = compute_signatures(
            x, frequency
        ), compute_signatures(y, frequency)
        assert any(
            x_signatures[shared] >= len(y) and y_signatures[shared] >= len(x)
            for shared in x_signatures.keys() & y_signatures.keys()
        )


def test_rare_tokens_are_indexed_individually_and_frequent_tokens_only_in_combination():
    tokens = np.random.default_rng(1).integers(0, 2**63, 100)
    assert (
        list(PrefixScheme().signatures(100, tokens, np.full(100, 2)))
        == tokens[:26].tolist()
    )
    assert (
        PrefixScheme()
        .signatures(100, tokens, np.full(100, 500))
        .keys()
        .isdisjoint(tokens.tolist())
    )


def test_components_match_brute_force(spark):
    result_df = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, build_corpus()))
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_sorted_tuples(brute_force_components(build_corpus()))


@pytest.mark.parametrize("either_plan", ["shuffled"], indirect=True)
def test_components_match_brute_force_with_hot_tokens_many_buckets_and_small_tiles(
    spark, monkeypatch, either_plan
):
    monkeypatch.setattr(shingle_sets, "MIN_HOT_REPEATS", 6)
    monkeypatch.setattr(shingle_sets, "POSTINGS_PER_BUCKET", 9000)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    monkeypatch.setattr(jaccard_join, "TOKENS_PER_GROUP", 5000)
    result_df = find_near_duplicates(
        create_documents_df(spark, build_corpus()),
        scheme=PrefixScheme(class_limits=(2, 5)),
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_sorted_tuples(brute_force_components(build_corpus()))


def test_join_returns_each_similar_pair_of_distinct_sets_once_with_similarity(spark):
    texts = [text for _, text in build_corpus()]
    members_df, links_df = find_similar_sets(
        create_documents_df(spark, enumerate(texts)),
        scheme=PrefixScheme(Fraction(1, 2), (2, 5)),
    )
    sets = {
        bytes(row.set_key): extract_shingles(texts[row.doc_id])
        for row in members_df.collect()
    }
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    actual = [
        (*sorted(map(bytes, link[:2])), link.similarity) for link in links_df.collect()
    ]
    assert sorted(actual) == [pair for pair in pairs if pair[2] >= 0.5]


def test_link_counts_match_brute_force_without_expanding_duplicates(spark):
    sets = [extract_shingles(text) for _, text in build_corpus()]
    expected = Counter()
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 7 * len(sets[a] & sets[b]) >= 3 * (len(sets[a]) + len(sets[b])):
            expected.update([a, b])
    result_df = find_similar_sets(
        with_clashing_columns(create_documents_df(spark, build_corpus()))
    ).link_counts()
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        (doc_id, expected[i]) for i, (doc_id, _) in enumerate(build_corpus())
    )


def test_large_cluster_deduplicates_to_one_row_without_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rng = random.Random(1)
    original_text = random_text("original", 200)
    rows = [(n, apply_random_edits(original_text, rng, 1)) for n in range(1000)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*rows, rows[0], (2000, None), (2001, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        0: 1,
        2000: 1,
        2001: 1,
    }
    assert sum(pair_counts) <= 2 * len(rows)
