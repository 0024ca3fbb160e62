"""Dictionary-encode the words in a text batch so each distinct word is processed only once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelbook.llm.workers.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_numpy,
)

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: a ragged array of `codes` that index into the `distinct` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split `texts` into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = cls.of(word_lists.flatten(), to_numpy(pc.list_value_length(word_lists)))
        return words.where(to_numpy(pc.binary_length(words.distinct)) > 0)

    @classmethod
    def of(cls, strings: pa.Array, lengths: np.ndarray | list[int]) -> "Words":
        """Dictionary-encode arbitrary `strings` as the words of texts with the given `lengths`."""
        encoded = strings.dictionary_encode()
        return cls(
            encoded.dictionary, to_numpy(encoded.indices), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = to_numpy(self.distinct.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def where(self, distinct_mask: np.ndarray) -> "Words":
        """Filter word occurrences using a boolean mask over the distinct words."""
        if distinct_mask.all():
            return self
        mask = distinct_mask[self.codes]
        return Words(
            self.distinct,
            self.codes[mask],
            lengths_to_offsets(segment_sums(mask, self.offsets)),
        )

    def total(self, word_values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum `word_values` (one value per distinct word) over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets, dtype)

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count the `width`-word shingles per text. A shorter text has one, or zero if no words."""
        return np.maximum(self.lengths - width + 1, self.lengths > 0)

    def shingle_columns(
        self, word_values: np.ndarray, width: int
    ) -> Iterator[np.ndarray]:
        """Yield one column of word values per shingle position, zero-padded past a text's end."""
        n_pad = width - 1
        padded = np.zeros(
            len(self.codes) + n_pad * len(self.lengths), word_values.dtype
        )
        padded[np.arange(len(self.codes)) + n_pad * parent_indices(self.offsets)] = (
            word_values[self.codes]
        )
        text_starts = self.offsets[:-1] + n_pad * np.arange(len(self.lengths))
        shingle_starts = concat_ranges(text_starts, self.shingle_counts(width))
        return (padded[offset:][shingle_starts] for offset in range(width))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row across the given integer columns."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes = (hashes + column.astype(np.uint64, copy=False)) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode rows of non-negative 32-bit integers as zero-based codes, one per distinct row."""
    codes = np.zeros(1, np.int64)
    for column in columns:
        codes = to_numpy(pa.array(codes << 32 | column).dictionary_encode().indices)
        codes = codes.astype(np.int64)
    return codes
