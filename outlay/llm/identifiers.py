"""Locate PII in text: well-formed emails, IP addresses, card and phone numbers, and other candidate identifiers.

Only Spark SQL functions are used. The patterns use possessive quantifiers and are tried only at valid start positions,
so they run in linear time and constant stack space, even on a megabyte of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    forall,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

from outlay.llm.rows import (
    ROW_KEY,
    row_key_columns,
    checkpoint_with_serial,
    text_or_empty,
)

CONTEXT_CHARS = 48
MIN_CANDIDATE_CHARS = 6


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


class IdentifierRule(NamedTuple):
    """Detection rule for one kind of identifier. Texts that do not contain ``hint`` are skipped."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    # Relaxed pattern that a value must match to be classified as this kind based on its context.
    loose_shape: str


IDENTIFIER_RULES = {
    "email": IdentifierRule(
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=isnotnull,
        loose_shape=r"[A-Za-z0-9](?:@|[(\[_]at[)\]_])[A-Za-z]",
    ),
    "ip": IdentifierRule(
        hint=".",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_valid=_is_ipv4_address,
        loose_shape=r"^[A-Za-z0-9]++(?:[.:-]++[A-Za-z0-9]++){2,}+$",
    ),
    "card": IdentifierRule(
        hint="",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        is_valid=_is_card_number,
        loose_shape=r"^(?:[ ./-]?[0-9Xx]){12,19}+$",
    ),
    "phone": IdentifierRule(
        hint="+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=lambda value: length(_extract_digits(value)).between(9, 15),
        loose_shape=r"^(?:[ ()+./-]{0,2}[0-9]){7,15}+$",
    ),
}

# Matches digit groups, or a token containing a digit, "@", or an obfuscated "@" such as "(at)".
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9._%+@/-])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?:[A-Za-z@:][A-Za-z0-9.@:]*[A-Za-z0-9])?"
    r"|(?=[A-Za-z._%+/-]*+(?:[0-9@]|[(\[]at[)\]]))[A-Za-z0-9]++(?:(?:[._%+@/-]|::?|[(\[]at[)\]])[A-Za-z0-9]++)*+)"
)


def _extract_matches(text: Column, kind: str | None, hint: str, pattern: str) -> Column:
    """Return the matches of a pattern, each with the length of the preceding gap and its surrounding context."""
    values = regexp_extract_all(text, lit(pattern), 0)

    def add_context(gaps: Column) -> Column:
        return transform(
            values,
            lambda value, position: struct(
                lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                length(gaps[position]).alias("gap"),
                right(gaps[position], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[position + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return when(
        text.contains(hint), transform(array(split(text, pattern)), add_context)[0]
    ).otherwise(array())


def scan_identifiers(docs: DataFrame) -> DataFrame:
    """Checkpoint and return (doc_id, text_hash, matches, serial) per row. This is the only pass over the texts."""
    text = col("text")
    rule_matches = [
        _extract_matches(text, name, rule.hint, rule.pattern)
        for name, rule in IDENTIFIER_RULES.items()
    ]
    matches = when(
        text.rlike(r"[0-9@(\[]"),
        concat(*rule_matches, _extract_matches(text, None, "", _CANDIDATE_PATTERN)),
    )
    texts = docs.select(*row_key_columns(), text_or_empty().alias("text"))
    return checkpoint_with_serial(texts.select(*ROW_KEY, matches.alias("matches")))


def extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return (serial, kind, value, start, end, before, after) per mention. Offsets are in code points, end exclusive.

    Valid matches are labelled with their kind. Candidates have a null kind and are dropped if they overlap a valid match.
    """
    matches = scanned.select("serial", posexplode("matches")).select(
        "serial", "pos", "col.*"
    )
    value = col("value")
    kind = col("kind")
    start = col("start")
    end = col("end")
    running_window = (
        Window.partitionBy("serial", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.repartition("serial").withColumn(
        "end", F.sum(col("gap") + length(value)).over(running_window)
    )
    is_mention = when(kind.isNull(), length(value) >= MIN_CANDIDATE_CHARS)
    for name, rule in IDENTIFIER_RULES.items():
        is_mention = is_mention.when(kind == name, rule.is_valid(value))
    spans = spans.withColumn("start", end - length(value)).filter(is_mention)

    doc_window = Window.partitionBy("serial")
    prev_match_end = F.max(when(kind.isNotNull(), end)).over(doc_window.orderBy(start))
    next_match_start = F.min(when(kind.isNotNull(), start)).over(
        doc_window.orderBy(start.desc())
    )
    overlaps = coalesce((prev_match_end > start) | (next_match_start < end), lit(False))
    mentions = spans.withColumn("overlaps", overlaps).filter(
        kind.isNotNull() | ~col("overlaps")
    )
    return mentions.select("serial", "kind", "value", "start", "end", "before", "after")
