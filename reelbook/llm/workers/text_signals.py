"""Per-text counts used as signals by the quality rules."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.workers.ragged import (
    parent_indices,
    concat_ranges,
    replace_text,
    slice_batches,
    segment_sums,
    to_numpy,
)
from reelbook.llm.workers.words import Words, factorize_rows

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
    "n_echo_words",
)

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with the quality signal columns in `SIGNALS`."""
    for batch in slice_batches(batches):
        words = Words.split(batch["text"])
        lines = _lines_with_words(batch["text"])
        yield replace_text(
            batch,
            n_words=words.lengths,
            word_chars=words.total(to_numpy(pc.utf8_length(words.distinct))),
            n_symbols=words.total(
                to_numpy(pc.count_substring_regex(words.distinct, SYMBOL))
            ),
            n_dup_lines=lines.lengths - _count_distinct(lines),
            n_repeat_words=_count_in_repeated_windows(words),
            n_lines=lines.lengths,
            n_letter_words=words.total(
                to_numpy(pc.match_substring_regex(words.distinct, r"\pL"))
            ),
            n_capital_words=words.total(to_numpy(pc.utf8_is_upper(words.distinct))),
            n_echo_words=_count_consecutive_repeats(words),
        )


def _lines_with_words(texts: pa.Array) -> Words:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.flatten(), to_numpy(pc.list_value_length(line_lists)))
    return lines.where(
        to_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines.distinct))) > 0
    )


def _count_distinct(words: Words) -> np.ndarray:
    pairs = np.unique(parent_indices(words.offsets) << 32 | words.codes)
    return np.bincount(pairs >> 32, minlength=len(words.lengths))


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    keys = parent_indices(words.offsets) << 32 | words.codes
    return segment_sums(np.diff(keys, prepend=-1) == 0, words.offsets)


def _count_in_repeated_windows(words: Words) -> np.ndarray:
    """Count the words covered by n-grams of length `REPEAT_WINDOW` that repeat within a text.

    N-grams are compared one word at a time and pruned as soon as their prefix is unique.
    """
    n_windows = np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    prefix_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    for offset in range(REPEAT_WINDOW):
        prefix_ids = factorize_rows([prefix_ids, words.codes[starts + offset]])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return segment_sums(covered, words.offsets)
