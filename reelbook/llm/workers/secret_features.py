"""Tokenize texts and extract shape, context and file-level features for each token.

A token is a run of letters, digits and non-ASCII characters, or a single punctuation character.
"""

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelbook.llm.workers.ragged import (
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    segment_sums,
)
from reelbook.llm.workers.words import hash_rows

N_TEMPLATES = 12
VALUES_PER_TEMPLATE = 2**16

_SPACE, _MARK, _SMALL, _CAPITAL, _DIGIT, _FOREIGN = range(6)
_BYTE_CLASSES = np.full(256, _SPACE, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _SMALL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[128:] = _FOREIGN

_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 4, 7, 10, 13, 16, 20, 28, 40], range(42)
).astype(np.uint16)
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LOWER_CASE_BITS = np.uint64(0x2020202020202020)


class Tokens:
    """Token byte ranges [`starts`, `ends`), stored as a ragged array with one sequence per text."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = raw_bytes(texts)
        self._kinds = _BYTE_CLASSES.take(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = np.minimum(self._kinds[:-1], self._kinds[1:]) <= _MARK
        is_boundary[self.text_starts] = True
        self._is_cut, is_non_space = is_boundary, self._kinds != _SPACE
        self.starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
        self.ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1
        self.offsets = self.starts.searchsorted(self.text_starts)

        after_newlines = self.starts.searchsorted(
            np.flatnonzero(self.data == ord("\n"))
        )
        begins_line = np.zeros(len(self.starts) + 1, bool)
        begins_line[self.offsets] = begins_line[after_newlines] = True
        self.begins_line = begins_line[:-1]

    def features(self, file_kinds: list[str | None]) -> Iterator[np.ndarray]:
        """Yield per-token values for each feature template. Token context never crosses lines."""
        is_punct = self._kinds.take(self.starts) == _MARK
        punct_bytes = self.data.take(self.starts).astype(np.uint16) * is_punct
        follows_space = (self.starts != np.roll(self.ends, 1)) | self.begins_line
        counts = self._count_kinds()
        shapes = np.where(
            is_punct, punct_bytes, _shapes(self.ends - self.starts, *counts)
        )
        hashes = self._word_hashes()
        spaced_shapes = shapes * 2 + follows_space

        yield spaced_shapes
        yield hashes
        yield is_punct * np.uint8(4) + follows_space * np.uint8(2) + np.roll(
            follows_space, -1
        )
        yield self._previous(shapes) * 2 + follows_space
        yield np.roll(spaced_shapes * ~self.begins_line, -1)
        previous_punct = self._previous(punct_bytes)
        yield self._previous(previous_punct) * 256 + previous_punct

        # The previous two words, skipping punctuation, as in `api_key": "`.
        line_ids = np.cumsum(self.begins_line, dtype=np.int32)
        n_words_before = np.cumsum(~is_punct) - ~is_punct
        word_hashes, word_line_ids = (
            np.pad(row[~is_punct], (2, 0)) for row in (hashes, line_ids)
        )
        for indices in (n_words_before + 1, n_words_before):
            yield word_hashes.take(indices) * (
                word_line_ids.take(indices) == line_ids
            ) ^ is_punct

        # The shape and first token of the enclosing whitespace-delimited run.
        run_starts = np.flatnonzero(follows_space)
        run_offsets = np.append(run_starts, len(follows_space))
        run_counts = (segment_sums(count, run_offsets, np.int32) for count in counts)
        run_shapes = _shapes(
            self.ends.take(run_offsets[1:] - 1) - self.starts.take(run_starts),
            *run_counts
        )
        run_ids = np.cumsum(follows_space) - 1
        yield run_shapes.take(run_ids) * 4 + is_punct * np.uint8(2) + follows_space
        yield hashes.take(run_starts).take(run_ids) * ~follows_space

        tokens_per_text = np.diff(self.offsets)
        has_digit = counts[0] > 0
        kind_hashes = [zlib.crc32((kind or "").encode()) % 2**15 for kind in file_kinds]
        yield np.array(kind_hashes, np.uint16).repeat(tokens_per_text) * 2 + has_digit
        yield self._file_styles(is_punct).repeat(tokens_per_text) * 2 + has_digit

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~self.begins_line

    def _count_kinds(self) -> list[np.ndarray]:
        """Count digits, uppercase letters, non-ASCII bytes and ASCII class changes per token."""
        classes = self._kinds
        is_non_ascii = self._kinds == _FOREIGN
        changes = (classes != np.roll(classes, 1)) & ~self._is_cut[:-1]
        changes &= ~(is_non_ascii | np.roll(is_non_ascii, 1))
        matches = map(
            np.flatnonzero,
            (classes == _DIGIT, classes == _CAPITAL, is_non_ascii, changes),
        )
        token_ids = (
            self.starts.searchsorted(positions, "right") - 1 for positions in matches
        )
        return [
            np.bincount(ids, minlength=len(self.starts)).astype(np.int32)
            for ids in token_ids
        ]

    def _word_hashes(self) -> np.ndarray:
        """Return a 16-bit hash of each full token, ignoring ASCII case."""
        windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            chunks = (windows[starts] | _LOWER_CASE_BITS) & _PREFIX_MASKS.take(
                n_left, mode="clip"
            )
            return hash_rows([chunks, n_left])

        hashes = hash_chunks(self.starts, self.ends - self.starts)
        long_tokens = np.flatnonzero(self.ends - self.starts > 8)
        n_extra = (self.ends[long_tokens] - self.starts[long_tokens] - 1) // 8
        starts = self.starts[long_tokens].repeat(n_extra) + 8 * concat_ranges(
            np.ones_like(long_tokens), n_extra
        )
        extra_hashes = hash_chunks(
            starts, self.ends[long_tokens].repeat(n_extra) - starts
        )
        hashes[long_tokens] += segment_sums(
            extra_hashes, lengths_to_offsets(n_extra), np.uint64
        )
        return (hashes >> 48).astype(np.uint16)

    def _file_styles(self, is_punct: np.ndarray) -> np.ndarray:
        """Bin each text by punctuation ratio and line length, which distinguish prose from
        code and config files."""
        n_tokens = np.maximum(np.diff(self.offsets), 1)
        punct_bins = np.digitize(
            segment_sums(is_punct, self.offsets) / n_tokens, [0.3, 0.5]
        )
        line_bins = np.digitize(
            segment_sums(self.begins_line, self.offsets) / n_tokens, [0.1]
        )
        return (punct_bins * 2 + line_bins).astype(np.uint16)


def _shapes(
    lengths: np.ndarray,
    digits: np.ndarray,
    uppercase: np.ndarray,
    non_ascii: np.ndarray,
    changes: np.ndarray,
) -> np.ndarray:
    """Encode each run's length, character mix and class changes as an integer from 128 to 4096."""
    shapes = _LENGTH_BUCKETS.take(lengths, mode="clip") * 256 + 128 + (non_ascii > 0)
    mixed = np.flatnonzero(digits | uppercase)
    lengths, digits, uppercase, changes = (
        a[mixed] for a in (lengths, digits, uppercase, changes)
    )
    digit_bin = np.sum([digits > 0, 3 * digits > lengths, digits == lengths], axis=0)
    uppercase_bin = np.sum(
        [uppercase > 0, uppercase > 1, uppercase + digits == lengths], axis=0
    )
    change_bin = np.sum([changes > 1, changes > 4, 3 * changes > lengths + 2], axis=0)
    shapes[mixed] += (digit_bin * 32 + uppercase_bin * 8 + change_bin * 2).astype(
        np.uint16
    )
    return shapes
