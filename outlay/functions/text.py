"""Text trimming, case conversion and tokenisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    try_parse_json,
    try_variant_get,
    upper,
    when,
)

# The Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACE_SEPARATORS = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Characters that Spark's upper() expands to several (the ligature fi becomes FI), their single-character
# replacements, and the private-use code points used as placeholders while upper() runs.
_EXPANDING_CHARS = "".join(
    letter for letter in map(chr, range(0x10000)) if len(letter.upper()) > 1
)
_SINGLE_CHAR_UPPER = "".join(
    c.title() if len(c.title()) == 1 else c for c in _EXPANDING_CHARS
).replace("ß", "ẞ")
_PLACEHOLDERS = "".join(
    chr(0x10FF00 + offset) for offset in range(len(_EXPANDING_CHARS))
)


def trim_spaces(text: Column) -> Column:
    """Strip Unicode space separators from both ends. ASCII text uses the much cheaper plain trim."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))


def is_blank(text: Column) -> Column:
    """Check whether text is empty after trimming, preserving nulls."""
    return trim_spaces(text) == ""


def is_missing(text: Column) -> Column:
    """Check whether text is null or empty after trimming."""
    return text.isNull() | is_blank(text)


def blank_to_null(text: Column) -> Column:
    """Trim text and convert empty strings to null."""
    return nullif(trim_spaces(text), lit(""))


def upper_case(text: Column) -> Column:
    """Upper-case each character individually, preserving length: ß becomes ẞ, not SS."""
    expanded = upper(text)
    length_preserved = translate(
        upper(translate(text, _EXPANDING_CHARS, _PLACEHOLDERS)),
        _PLACEHOLDERS,
        _SINGLE_CHAR_UPPER,
    )
    return when(length(expanded) == length(text), expanded).otherwise(length_preserved)


def lower_case(text: Column) -> Column:
    """Lower-case each character individually: İ gains no combining dot and Σ never becomes a final sigma."""
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def fill_label(text: Column, default: str) -> Column:
    """Trim a label, preserving case. Null or blank labels become ``default``."""
    return coalesce(blank_to_null(text), lit(default))


def normalize_label(text: Column, default: str) -> Column:
    """Trim and upper-case a label so that case variants group together. Null or blank labels become ``default``."""
    return fill_label(upper_case(text), default)


def strip_suffix(text: Column, suffix: str, default: str) -> Column:
    """Remove a trailing ``suffix`` and any ASCII whitespace before it, then apply :func:`fill_label`."""
    return fill_label(
        regexp_replace(text, rf"[ \t\n\f\r]*{re.escape(suffix)}\z", ""), default
    )


def fold_label(text: Column) -> Column:
    """Lower-case and collapse all Unicode whitespace, so that differently formatted labels match."""
    return trim(regexp_replace(lower_case(text), r"\p{IsWhite_Space}+", " "))


def words(text: Column) -> Column:
    """Tokenise the full text into lower-cased runs of Unicode letters and decimal digits. Null gives an empty array."""
    return regexp_extract_all(
        lower_case(coalesce(text, lit(""))), lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def is_json_object(text: Column) -> Column:
    """Check whether text is exactly one JSON object. Parsing it as a single-element array detects trailing garbage."""
    elements = try_variant_get(
        try_parse_json(concat(lit("["), text, lit("]"))), "$", "array<variant>"
    )
    return text.rlike(r"(?s)\A\s*\{.*\}\s*\z") & array_size(elements).eqNullSafe(1)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the order given."""
    return concat_ws(
        ",", *[when(condition, lit(name)) for name, condition in conditions.items()]
    )
