import hashlib
from collections import Counter

from outlay.llm.exact_dedup import (
    Chunker,
    build_chunk_recipes,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    random_text,
    with_clashing_columns,
)

LONG_TEXT = random_text("long", 30_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + " ",
            " " + LONG_TEXT,
            "tie",
            "tie",
        ]
    ),
    (50, "repeated row"),
    (50, "repeated row"),
    (50, "same id, other text"),
    (None, "tie"),
    (None, "only null ids"),
    (None, "only null ids"),
]


def test_chunks_are_independent_of_batch_and_stable_under_insertion():
    text, chunker = LONG_TEXT.encode(), Chunker()
    [chunks], (_, batched_chunks, _) = chunker.chunks([text]), chunker.chunks(
        [b"before", text, b"after"]
    )
    [edited_chunks] = chunker.chunks([text[:5000] + b"inserted" + text[5000:]])
    assert chunks == batched_chunks and b"".join(chunks) == text
    assert len(chunks) > 10 and max(map(len, chunks)) <= chunker.max_bytes
    assert len(set(chunks) - set(edited_chunks)) <= 2


def test_duplicate_groups_match_brute_force_and_keep_one_row_each(spark, either_plan):
    rows = find_exact_duplicates(
        with_clashing_columns(create_documents_df(spark, ROWS))
    ).collect()
    expected = []
    for doc_id, text in ROWS:
        member_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(member_ids),
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in rows
    ) == to_sorted_tuples(expected)
    assert Counter(row.text_sha256 for row in rows if row.kept) == Counter(
        {row.text_sha256 for row in rows}
    )
    assert all(row.doc_id == row.keep_id for row in rows if row.kept)


def test_chunk_identifiers_are_widened_on_hash_collision(spark):
    docs_df = create_documents_df(spark, [(i, f"text {i}") for i in range(200)])
    chunk_ids = [
        bytes(row.recipe[0])
        for row in build_chunk_recipes(docs_df, Chunker(identifier_bytes=1)).collect()
    ]
    assert len(set(chunk_ids)) == 200 and len(chunk_ids[0]) > 1


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(
    spark, either_plan
):
    docs_df = with_clashing_columns(create_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )
