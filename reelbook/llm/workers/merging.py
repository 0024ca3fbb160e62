"""Vectorized byte-pair encoding (BPE) over a ragged array of pre-tokens."""

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from reelbook.llm.workers.ragged import (
    lengths_to_offsets,
    parent_indices,
    replace_text,
    slice_batches,
    segment_sums,
)
from reelbook.llm.workers.tokenizing import (
    ignores_white_space,
    get_or_compute,
    split_units,
)

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN = -1

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def build_merge_tables(tokenizer: Tokenizer) -> dict[str, np.ndarray]:
    """Build the `MergeTable` arguments. Raise ValueError unless the tokenizer is plain BPE."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in spec["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"Only plain BPE can be counted, not {model['type']} with {unsupported}"
        )

    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    chars = {token[0] for token in vocab if token[1:] in ("", suffix)}
    alphabet = np.full((2, max(map(ord, chars)) + 2), _UNKNOWN, np.int64)
    for char in chars:
        alphabet[:, ord(char)] = vocab.get(char, _UNKNOWN), vocab.get(
            char + suffix, _UNKNOWN
        )
    merges = [
        (vocab[left], vocab[right], vocab[left + right])
        for left, right in model["merges"]
    ]
    return {"alphabet": alphabet, "merges": np.array(merges, np.int64).reshape(-1, 3)}


class MergeTable:
    """BPE lookup tables. `merges` holds (left, right, result) token IDs in rank order. `alphabet`
    maps each code point to its token ID inside a pre-token (row 0) and at its end (row 1).
    """

    def __init__(self, alphabet: np.ndarray, merges: np.ndarray):
        self._alphabet = alphabet
        left_ids, right_ids, self._results = merges.T
        pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

        # If a merge can create a higher-priority pair, occurrences must be merged one at a time.
        ranks = np.arange(len(merges))
        last_merge = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_merge, self._results, ranks)
        self._is_ordered = (
            np.maximum(last_merge[left_ids], last_merge[right_ids]) < ranks
        ).all()

    def count_symbols(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges.

        Each iteration merges the lowest-rank pair in every unfinished sequence.
        """
        symbols, seq_ids = self._spell(pre_tokens)
        counts = np.bincount(seq_ids, minlength=len(pre_tokens))
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, seq_ids)
        while len(symbols):
            starts = np.flatnonzero(np.diff(seq_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                counts[seq_ids[starts]]
            )
            is_active = min_ranks != _NO_MERGE
            indices = self._disjoint(
                np.flatnonzero(is_active & (ranks == min_ranks)), seq_ids
            )

            symbols[indices] = self._results[ranks[indices]]
            np.subtract.at(counts, seq_ids[indices], 1)
            is_active[indices + 1], ranks[indices] = False, -1
            symbols = symbols[is_active]
            seq_ids = seq_ids[is_active]
            ranks = ranks[is_active]

            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[stale] = self._ranks_at(stale, symbols, seq_ids)
        return counts

    def _spell(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's token ID and sequence ID, skipping out-of-vocabulary ones."""
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        seq_ids = parent_indices(lengths_to_offsets(list(map(len, pre_tokens))))
        is_last = np.diff(seq_ids, append=-1) != 0
        columns = np.minimum(code_points, self._alphabet.shape[1] - 1)
        symbols = self._alphabet[is_last.astype(np.intp), columns]
        return symbols[symbols != _UNKNOWN], seq_ids[symbols != _UNKNOWN]

    def _ranks_at(self, indices: np.ndarray, symbols: np.ndarray, seq_ids: np.ndarray):
        """Return the merge rank of the pair starting at each index, or `_NO_MERGE`."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        pairs = symbols[indices] << 32 | symbols[next_indices]
        slots = self._pairs.searchsorted(pairs)
        is_pair = (next_indices > indices) & (seq_ids[next_indices] == seq_ids[indices])
        return np.where(
            is_pair & (self._pairs[slots] == pairs), self._ranks[slots], _NO_MERGE
        )

    def _disjoint(self, indices: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs from left to right, e.g. every other pair in `aaaa`."""
        if not self._is_ordered:
            return indices[np.diff(seq_ids[indices], prepend=-1) != 0]
        is_run_start = np.diff(indices, prepend=-2) > 1
        run_starts = np.maximum.accumulate(np.where(is_run_start, indices, 0))
        return indices[(indices - run_starts) % 2 == 0]


class TokenCounter:
    """Count tokens using the tokenizer's normalizer and pre-tokenizer, then a `MergeTable`."""

    def __init__(self, tokenizer: Tokenizer, table: MergeTable):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._table = table
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text. Each occurrence of an added token counts as one."""
        pre_tokens, offsets, n_added = [], [0], []
        for text in texts:
            parts = self._added.split(text)
            for part in filter(None, parts):
                pre_tokens += self._pre_tokenize(part)
            offsets.append(len(pre_tokens))
            n_added.append(len(parts) - 1)
        n_merged = segment_sums(
            self._table.count_symbols(pre_tokens), np.array(offsets)
        )
        return (n_merged + np.array(n_added, np.int64)).tolist()

    def _pre_tokenize(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]


def count_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_tokens`, using a broadcast tokenizer, its merge tables and a cache."""
    tokenizer, tables, cache = shared.value
    counter = TokenCounter(tokenizer, MergeTable(**tables))
    by_word = ignores_white_space(tokenizer)
    for batch in slice_batches(batches):
        units = split_units(batch["text"], by_word)
        counts = np.array(
            get_or_compute(cache, units.distinct, counter.count), np.int64
        )
        yield replace_text(batch, n_tokens=units.total(counts))
