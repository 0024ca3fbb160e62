import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.functions import display, subrip, text
from tests.tables import evaluate_column_function

SRT_TIME_RANGE = "00:00:00,000 --> 00:00:02,340"
THIRTY_WORDS = " ".join(f"w{n}" for n in range(30))

# The malformed captions in these cases are synthetic.
CASES = {
    subrip.clean_subtitle: {
        f"1\n{SRT_TIME_RANGE}\nHello <i>world</i>\n\n2\n{SRT_TIME_RANGE}\nxin chào\n": "Hello world xin chào",
        f"1\r\n{SRT_TIME_RANGE}\r\nHi\r\n": "Hi",
        f"1\n{SRT_TIME_RANGE}\n2024\nin 2024": "in 2024",
        f"1\n{SRT_TIME_RANGE}\n<i></i>": "",
        f"\ufeff1\n{SRT_TIME_RANGE} X1:4\nx": "\ufeff1 X1:4 x",
        " 12\nx": "12 x",
        "<b>42</b>": "42",
        "a<br>b": "ab",
        "a < b\nand c > d": "a d",
        "a <> b &amp; [Music]": "a <> b &amp; [Music]",
        "00:00:00.000 --> 00:00:02.340\nx": "00:00:00.000 --> 00:00:02.340 x",
        "a\r12\rb": "a 12 b",
        "a\u202812\u2028b": "a 12 b",
        "\u0661\u0662\nx": "x",
        "a\u00a0b \u3000c\u001f d  e": "a b c d e",
        "a\u200bb": "a\u200bb",
    },
    text.lead_summary: {
        "": "...",
        " \n": "...",
        " one\ttwo ": "one two...",
        "Done.": "Done....",
        THIRTY_WORDS: f"{THIRTY_WORDS}...",
        f"{THIRTY_WORDS} more": f"{THIRTY_WORDS}...",
    },
    text.terms: {
        "": [],
        "It's ĐÊM_2, ½!": ["it", "s", "đêm", "2"],
        "e\u0301 É 日本語。": ["e\u0301", "é", "日本語"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
    },
    display.format_duration: {
        0: "0s",
        59: "59s",
        60: "1m 0s",
        3599: "59m 59s",
        3600: "1h 0m 0s",
        3661: "1h 1m 1s",
        90_000: "25h 0m 0s",
        -1: "-1h 59m 59s",
    },
    display.format_views: {
        0: "0",
        999: "999",
        1000: "1.000",
        -1234: "-1.234",
        2**63 - 1: "9.223.372.036.854.775.807",
    },
    subrip.format_time: {
        -5: "00:00:00,000",
        3_723_004: "01:02:03,004",
        360_000_000: "100:00:00,000",
    },
}

longs = st.lists(st.integers(-(2**63), 2**63 - 1), min_size=100, max_size=100)


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases_and_null(spark, function):
    data_type = "string" if isinstance(next(iter(CASES[function])), str) else "bigint"
    expected = {**CASES[function], None: None}
    assert (
        dict(
            zip(
                expected, evaluate_column_function(spark, function, expected, data_type)
            )
        )
        == expected
    )


@settings(max_examples=4)
@given(longs)
def test_formatted_numbers_round_trip(spark, numbers):
    numbers = [*numbers, -(2**63), 2**63 - 1]
    durations = evaluate_column_function(
        spark, display.format_duration, numbers, "bigint"
    )
    views = evaluate_column_function(spark, display.format_views, numbers, "bigint")
    seconds_per_unit = {"h": 3600, "m": 60, "s": 1}
    for number, duration, formatted_views in zip(
        numbers, durations, views, strict=True
    ):
        assert (
            sum(
                int(part[:-1]) * seconds_per_unit[part[-1]]
                for part in duration.split(" ")
            )
            == number
        )
        assert re.fullmatch(r"-?\d{1,3}(\.\d{3})*", formatted_views)
        assert int(formatted_views.replace(".", "")) == number


def test_normalize_whitespace_follows_unicode_definition(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    texts = [f"{c}a{c}b {c}é{c} d{c}{c}" for c in characters]
    normalized = evaluate_column_function(spark, text.normalize_whitespace, texts)
    for character, before, after in zip(characters, texts, normalized, strict=True):
        assert after == ("a b é d" if character.isspace() else before)
