import sys
import unicodedata

import pytest

from outlay.functions import text
from tests.builders import evaluate_column_function


def assert_maps(spark, function, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, "string"),
                strict=True,
            )
        )
        == expected
    )


def test_space_separators_match_unicode_zs_category():
    zs_characters = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }
    assert set(text.SPACE_SEPARATORS) == zs_characters


def test_trim_spaces_strips_space_separators_but_not_tabs_or_newlines(spark):
    padded = {
        f"{space} a{space}b {space}": f"a{space}b" for space in text.SPACE_SEPARATORS
    }
    assert_maps(
        spark,
        text.trim_spaces,
        padded | {" \ta\n ": "\ta\n", "\u200ba": "\u200ba", None: None},
    )


def test_blank_text_becomes_null(spark):
    assert_maps(
        spark,
        text.blank_to_null,
        {" roads\xa0": "roads", "": None, "\u3000 ": None, "\t": "\t", None: None},
    )


def test_fill_label_preserves_case(spark):
    assert_maps(
        spark,
        lambda label: text.fill_label(label, "?"),
        {" North ": "North", " ": "?", None: "?"},
    )


def test_normalize_label_uppercases_per_character(spark):
    expected = {
        " peña ": "PEÑA",
        "Straße": "STRAẞE",
        "ﬁeld ß": "ﬁELD ẞ",
        "ᾳ": "ᾼ",
        "\xa0": "?",
        None: "?",
    }
    assert_maps(spark, lambda label: text.normalize_label(label, "?"), expected)


def test_suffix_is_stripped_before_trimming_without_requiring_word_boundary(spark):
    expected = {
        "North DEO": "North",
        "North\t\nDEO": "North",
        "North\xa0DEO": "North",
        "North DEO DEO": "North DEO",
        "North DEO ": "North DEO",
        "North DEO\n": "North DEO\n",
        "North deo": "North deo",
        "RODEO": "RO",
        "DEO": "?",
        None: "?",
    }
    assert_maps(spark, lambda label: text.strip_suffix(label, "DEO", "?"), expected)


def test_fold_label_normalizes_case_and_whitespace_but_preserves_accents(spark):
    assert_maps(
        spark,
        text.fold_label,
        {"\tRegion \xa0 PEÑA\n": "region peña", "": "", None: None},
    )


def test_words_extracts_runs_of_letters_and_decimal_digits(spark):
    expected = {
        "Km 12+5, m² PEÑA_b": ["km", "12", "5", "m", "peña", "b"],
        "İz ΟΔΟΣ": ["iz", "οδοσ"],
        "?": [],
        None: [],
    }
    assert_maps(spark, text.words, expected)


def test_words_does_not_truncate_long_text(spark):
    (tokens,) = evaluate_column_function(
        spark, text.words, ["road " * 50_000 + "end"], "string"
    )
    assert (len(tokens), tokens[-1]) == (50_001, "end")


@pytest.mark.parametrize(
    ("verdict", "texts"),
    [
        (True, ["{}", ' {"a": [1, {"b": null}]}\n']),
        (False, ["", "[1]", "null", "{", "{'a': 1}", "{} {}", "{}, {}"]),
    ],
)
def test_is_json_object_accepts_only_a_single_object(spark, verdict, texts):
    assert_maps(spark, text.is_json_object, dict.fromkeys(texts, verdict))
