"""Formatting, parsing and cleaning of SubRip (SRT) captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.functions.text import WHITE_SPACE, normalize_whitespace

# Patterns removed by cleaning: digit-only lines, time ranges and tags. Any Unicode digit matches.
CUE_NUMBER = rf"(?md)^\p{{Nd}}+{WHITE_SPACE}*$"
TIME_RANGE = r"\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3} --> \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3}"
TAG = "<[^>]++>"

# Matches the cue number and time range at the start of a valid block. ASCII digits only.
BLOCK_HEADER = r"\A\d{1,18}\n\d\d:\d\d:\d\d,\d{3} --> \d\d:\d\d:\d\d,\d{3}"

ARROW = " --> "
HOUR_MS = 3_600_000


def strip_cue_numbers(text: Column) -> Column:
    """Blank out lines containing only digits and trailing whitespace. Indented numbers are kept."""
    return F.regexp_replace(text, CUE_NUMBER, "")


def strip_timestamps(text: Column) -> Column:
    """Remove time ranges anywhere in the text. Those with dot-separated milliseconds are kept."""
    return F.regexp_replace(text, TIME_RANGE, "")


def strip_tags(text: Column) -> Column:
    """Remove non-empty `<...>` tags, including multiline ones, without inserting a space."""
    # Consume the remaining text at the first unclosed `<` to avoid rescanning from each later one.
    return F.regexp_replace(text, rf"{TAG}|(<[^>]*+\z)", "$1")


def strip_markup(text: Column) -> Column:
    """Remove cue numbers, then time ranges, then tags.

    Order matters: a caption line `2024` is removed, while `<b>2024</b>` becomes `2024`.
    """
    without_cue_numbers = strip_cue_numbers(text)
    # A substring check is much cheaper than running a regex that finds no match.
    return (
        F.when(text.contains(ARROW), strip_tags(strip_timestamps(without_cue_numbers)))
        .when(text.contains(">"), strip_tags(without_cue_numbers))
        .otherwise(without_cue_numbers)
    )


def clean_subtitle(text: Column) -> Column:
    """Convert SRT to one line of plain text, keeping entities and annotations such as `[Music]`."""
    return normalize_whitespace(strip_markup(text))


def format_time(ms: Column) -> Column:
    """Format milliseconds as `HH:MM:SS,mmm`. Hours may exceed two digits; negatives clamp to 0."""
    ms = F.when(ms < 0, 0).otherwise(ms)
    hours = quotient(ms, HOUR_MS)
    return F.concat(
        F.when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        F.lit(":"),
        _zero_pad(quotient(ms, 60_000) % 60, 2),
        F.lit(":"),
        _zero_pad(quotient(ms, 1000) % 60, 2),
        F.lit(","),
        _zero_pad(ms % 1000, 3),
    )


def format_block(
    cue_no: Column, start_ms: Column, end_ms: Column, text: Column
) -> Column:
    """Format a cue's number, time range and text as an SRT block. Null text is treated as empty."""
    time_range = F.concat(format_time(start_ms), F.lit(ARROW), format_time(end_ms))
    return F.concat_ws(
        "\n", cue_no.cast("string"), time_range, F.coalesce(text, F.lit(""))
    )


def is_header_strippable(cue_no: Column, start_ms: Column, end_ms: Column) -> Column:
    """Return whether cleaning would fully remove the cue's number and time range."""
    return (cue_no >= 0) & (F.greatest(start_ms, end_ms) < 100 * HOUR_MS)


def split_blocks(srt: Column) -> Column:
    """Split SRT text on blank lines, after stripping any byte order mark and normalizing CRLF."""
    normalized = F.replace(
        F.regexp_replace(srt, r"\A\ufeff", ""), F.lit("\r\n"), F.lit("\n")
    )
    cleaned = F.regexp_replace(normalized, r"(?md)^[ \t]+$", "")
    padded = F.concat(F.lit("\n\n"), cleaned, F.lit("\n\n"))
    return F.array_remove(F.split(padded, r"\n{2,}"), "")


def parse_block(block: Column) -> Column:
    """Parse a block into a struct of `is_valid`, `cue_no`, `start_ms`, `end_ms` and `text`.

    For a malformed block, the numeric fields are null and `text` holds the entire block.
    """
    is_valid = block.rlike(BLOCK_HEADER)
    lines = F.split(block, "\n", 3)
    time_range = F.get(lines, 1)
    return F.struct(
        is_valid.alias("is_valid"),
        F.when(is_valid, F.get(lines, 0).cast("long")).alias("cue_no"),
        F.when(is_valid, _parse_time(time_range, 1)).alias("start_ms"),
        F.when(
            is_valid, _parse_time(time_range, 1 + len("HH:MM:SS,mmm" + ARROW))
        ).alias("end_ms"),
        F.when(is_valid, F.coalesce(F.get(lines, 2), F.lit("")))
        .otherwise(block)
        .alias("text"),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _parse_time(line: Column, position: int) -> Column:
    def to_long(offset: int, width: int) -> Column:
        return F.substring(line, position + offset, width).cast("long")

    return (
        to_long(0, 2) * HOUR_MS
        + to_long(3, 2) * 60_000
        + to_long(6, 2) * 1000
        + to_long(9, 3)
    )
