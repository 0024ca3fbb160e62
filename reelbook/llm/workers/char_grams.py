"""Hashed character n-gram features and batch processing for the toxicity classifier."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.workers.logistic import SparseRows, sigmoid
from reelbook.llm.workers.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    replace_text,
    slice_batches,
)
from reelbook.llm.workers.words import HASH_MULTIPLIER, Words

_HASH_BITS = 22
_NON_WORD_PATTERN = r"[^\pL\pM\pN ]+"


class CharNgrams:
    """Character n-grams of the distinct words in each text, computed once per vocabulary word.

    A word is a lowercased run of letters, marks and digits, padded with a space on each side.
    """

    def __init__(self, texts: pa.Array, widths: range):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_WORD_PATTERN, " "
        )
        words = Words.split(normalized)
        self._n_texts = len(texts)
        self._n_words = len(words.distinct)
        self._texts, self._words, _ = _count_pairs(
            parent_indices(words.offsets), words.codes
        )
        padded = [f" {word} " for word in words.distinct.to_pylist()]
        self._letters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        self._word_of = parent_indices(lengths_to_offsets(list(map(len, padded))))
        self._widths = widths

    def add_counts(self, counts: np.ndarray, labels: np.ndarray) -> None:
        """Update `counts` in place by class and n-gram hash, given one class label per text."""
        doc_freqs_by_class = [
            np.bincount(
                self._words[labels[self._texts] == label], minlength=self._n_words
            )
            for label in range(len(counts))
        ]
        for word_ids, hashes in self._by_width():
            for class_counts, doc_freqs in zip(counts, doc_freqs_by_class, strict=True):
                np.add.at(class_counts, hashes, doc_freqs[word_ids])

    def frequencies(self, hash_to_column: np.ndarray) -> SparseRows:
        """Return each text's sublinear term frequencies, 1 + log(count), for the mapped hashes."""
        mapped = [
            (word_ids, hash_to_column[hashes]) for word_ids, hashes in self._by_width()
        ]
        word_ids = np.concatenate([word_ids[cols >= 0] for word_ids, cols in mapped])
        cols = np.concatenate([cols[cols >= 0] for _, cols in mapped])[
            np.argsort(word_ids)
        ]
        grams_per_word = np.bincount(word_ids, minlength=self._n_words)
        lengths = grams_per_word[self._words]
        text_cols = cols[
            concat_ranges(lengths_to_offsets(grams_per_word)[self._words], lengths)
        ]
        text_ids, text_cols, counts = _count_pairs(
            self._texts.repeat(lengths), text_cols
        )
        offsets = text_ids.searchsorted(np.arange(self._n_texts + 1))
        return SparseRows(offsets, text_cols, 1 + np.log(counts))

    def _by_width(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word IDs and hashes of all n-grams, one width at a time."""
        hashes = np.zeros(len(self._letters) + 1, np.uint64)
        for width in range(1, self._widths.stop):
            hashes = (hashes[:-1] + self._letters[width - 1 :]) * HASH_MULTIPLIER
            hashes ^= hashes >> 32
            if width in self._widths:
                word_ids = self._word_of[width - 1 :]
                in_word = word_ids == self._word_of[: len(word_ids)]
                yield word_ids[in_word], (hashes[in_word] >> 64 - _HASH_BITS).astype(
                    np.int32
                )


def count_grams(
    widths: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each hashed `gram` in the `clean` and `toxic` texts of a partition."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int64)
    for batch in slice_batches(batches):
        CharNgrams(batch["text"], widths).add_counts(counts, batch["toxic"].to_numpy())
    grams = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"gram": grams, "clean": counts[0, grams], "toxic": counts[1, grams]}
    )


def describe_batches(
    widths: range, grams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with a sparse feature vector over `grams`, as `columns` and `values`."""
    for batch, features in _with_frequencies(widths, grams, batches):
        yield replace_text(
            batch,
            columns=to_list_array(features.columns.astype(np.int32), features.offsets),
            values=to_list_array(features.values.astype(np.float32), features.offsets),
        )


def score_batches(
    widths: range,
    grams: np.ndarray,
    weights: np.ndarray,
    bias: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its `score` from a logistic regression model over `grams`."""
    for batch, features in _with_frequencies(widths, grams, batches):
        yield replace_text(batch, score=sigmoid(features.times(weights) + bias))


def _with_frequencies(
    widths: range, grams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    hash_to_column = np.full(2**_HASH_BITS, -1, np.int32)
    hash_to_column[grams] = np.arange(len(grams))
    for batch in slice_batches(batches):
        yield batch, CharNgrams(batch["text"], widths).frequencies(hash_to_column)


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs of non-negative 32-bit integers and their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 2**32 - 1, counts
