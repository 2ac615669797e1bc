"""All addresses and numbers in these tests are synthetic."""

import random
import re

from outlay.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from outlay.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    to_sorted_tuples,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    """Return the (kind, start, end) spans matched by the naive reference rules, sorted by start."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_seed_spans(row):
    return [(span.kind, span.start, span.end) for span in row.spans if span.is_seed]


def test_seed_spans_match_reference_rules_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [*"ab😀é @@..-+ ()\n", "1", "25", "0256", "4111 1111", "1111-1111"]
    fragments += ["x@y.z", "1.2.3.4", "+1 555 010 9999"]
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
        "4111111111111111@a.b_c@d.e",
        None,
        "",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1]), (1, texts[2])]
    actual = find_personal_data(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    expected = [(doc_id, reference_seed_spans(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        (row.doc_id, extract_seed_spans(row)) for row in actual
    ) == to_sorted_tuples(expected)
    assert {span.kind for row in actual for span in row.spans} == REFERENCE_RULES.keys()


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [*EDGE_CASE_TEXTS, "1" * 500_000, "1 " * 300_000, "a" * 500_000 + "@"]
    texts += ["a@" + "b." * 300_000 + "c", "a@b.c " * 20_000]
    counts = {
        row.doc_id: len(row.spans)
        for row in find_personal_data(
            create_documents_df(spark, enumerate(texts))
        ).collect()
    }
    assert [counts[n] for n in range(len(texts))] == [0] * (len(texts) - 2) + [
        1,
        20_000,
    ]


def test_bootstrapping_iteratively_discovers_identifiers_from_seed_contexts(
    spark, either_plan
):
    texts = [
        *(f"Please call me at +1 555 010 {n:04d} today" for n in range(60)),
        *(f"Please call me at 555-01{n:02d} today" for n in range(12)),
        *(f"our hotline is 555-01{n:02d}." for n in range(12)),
        *(f"mail to user{n}@mail.example" for n in range(10)),
        *[f"order number 4111 1111 1111 1111 or {n}" for n in range(50)],
        "our hotline is 555-0777.",
        "😀 mail to sam(at)mail.example, never 555-0100",
        "order number 4111 1111 1111 1112, invoice 555-0888, call me at room12b",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))

    def find_identifiers(settings):
        last_rows = (
            find_personal_data(docs_df, settings).orderBy("doc_id").collect()[-3:]
        )
        return [
            [
                (span.kind, texts[row.doc_id][span.start : span.end])
                for span in row.spans
            ]
            for row in last_rows
        ]

    first_iteration_matches = [("email", "sam(at)mail.example"), ("phone", "555-0100")]
    assert find_identifiers(BootstrapSettings(iterations=1)) == [
        [],
        first_iteration_matches,
        [],
    ]
    assert find_identifiers(BootstrapSettings()) == [
        [("phone", "555-0777")],
        first_iteration_matches,
        [],
    ]


def test_bootstrapping_from_known_access_tokens_finds_held_out_tokens_without_false_positives(
    spark, medium_dir
):
    docs_df = read_table(spark, medium_dir, "documents")
    corpus_text = "\n".join(row.text or "" for row in docs_df.collect())
    tokens = sorted(
        set(re.findall(r'token = "([0-9a-f]{40})"', corpus_text, re.IGNORECASE))
    )
    known_rows = [(token, "token") for index, token in enumerate(tokens) if index % 3]
    known_df = spark.createDataFrame(
        [*known_rows, known_rows[0], (None, "token"), (tokens[0], None)],
        "value string, kind string",
    )
    spans = [
        span
        for row in find_personal_data(docs_df, known=known_df).collect()
        for span in row.spans
        if not span.is_seed
    ]
    assert {(span.value, span.kind) for span in spans} == {
        (token, "token") for token in tokens
    }
    assert {span.value for span in spans if span.confidence < 1} == set(tokens[::3])


def test_redaction_masks_every_span_and_changes_nothing_else(spark, either_plan):
    redactions = {
        "😀é sam@mail.example or +1 555 010 9999!": "😀é [EMAIL] or [PHONE]!",
        "a1.2.3.4b5.6.7.8c@mail.example, 1.2.3.4": "[EMAIL], [IP]",
        "1.2.3.4+1 555 010 9999": "[IP][PHONE]",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
    }
    texts = [*redactions, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    redacted_df = redact_personal_data(
        with_clashing_columns(create_documents_df(spark, rows))
    )
    expected_df = with_clashing_columns(
        create_documents_df(
            spark, [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
        )
    )
    assert redacted_df.columns == expected_df.columns
    assert to_sorted_tuples(redacted_df.collect()) == to_sorted_tuples(
        expected_df.collect()
    )


def test_redaction_of_empty_input_returns_empty_result(spark):
    assert redact_personal_data(create_documents_df(spark, [])).isEmpty()
