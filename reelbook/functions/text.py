"""Text normalization, tokenization and lead summaries.

A *word* is a whitespace-delimited token, including punctuation. A *term* is a lowercased sequence
of Unicode letters, marks and decimal digits. Searches and frequency counts compare terms.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four information separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Default summary length in words, and the suffix that is always appended.
SUMMARY_WORDS = 30
SUMMARY_SUFFIX = "..."


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space."""
    # Most whitespace is already a single space, which is cheaper to skip than to replace.
    return F.regexp_replace(text, f"{WHITE_SPACE}(?:{WHITE_SPACE}++|(?<! ))", " ")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(collapse_whitespace(text))


def first_words(normalized_text: Column, n: int = SUMMARY_WORDS) -> Column:
    """Return the first `n` words of whitespace-normalized text."""
    return F.substring_index(normalized_text, " ", n)


def word_count(normalized_text: Column) -> Column:
    """Count the words in non-empty, whitespace-normalized text."""
    return (
        F.octet_length(normalized_text)
        - F.octet_length(F.replace(normalized_text, F.lit(" ")))
        + 1
    )


def lead_summary(
    text: Column, n: int = SUMMARY_WORDS, suffix: str = SUMMARY_SUFFIX
) -> Column:
    """Return the first `n` words with `suffix` appended, even if the text is shorter or blank."""
    return F.concat(first_words(normalize_whitespace(text), n), F.lit(suffix))


def terms(text: Column) -> Column:
    """Tokenize text into terms, preserving order and duplicates."""
    cleaned = F.regexp_replace(text, r"[^ \p{L}\p{M}\p{Nd}]+", " ")
    return F.array_remove(F.split(F.lower(cleaned), " "), "")


def explode_non_empty(text: Column) -> Column:
    """Return a generator expression for `select` that drops rows where `text` is null or empty.

    A filter would be pushed below the projection and evaluate an expensive `text` twice.
    """
    return F.explode(F.array_remove(F.array(F.coalesce(text, F.lit(""))), ""))


def collect_in_order(value: Column, sort_key: Column) -> Column:
    """Collect a group's values by ascending `sort_key`, deduplicating (key, value) pairs."""
    pairs = F.collect_set(F.struct(sort_key.alias("order"), value.alias("value")))
    return F.sort_array(pairs)["value"]


def join_in_order(text: Column, sort_key: Column, separator: str) -> Column:
    """Concatenate a group's texts by ascending `sort_key`, deduplicating (key, text) pairs."""
    return F.array_join(collect_in_order(text, sort_key), separator)
