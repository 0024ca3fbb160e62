"""Tokenization with a per-worker cache to avoid re-encoding repeated words."""

from collections.abc import Callable
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelbook.llm.workers.ragged import lengths_to_offsets, raw_bytes
from reelbook.llm.workers.words import Words

Value = TypeVar("Value")

# Per-worker cache limits. They affect performance only, never results.
_MOST_REMEMBERED = 2**19
_MAX_CACHED_LENGTH = 48

_WORDS_PER_CALL = 128

# A mix of words and whitespace used to check whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = (
    " One  word's\tend.\n\nNext, 12 345 (déjà) \r\n ΟΔΟΣ \u0301x 東京 ... !\x0b\x0cend "
)


def ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether encoding words separately gives the same tokens as encoding the full text."""
    text_ids, *ids_per_word = _encode_each(
        tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()]
    )
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    return text_ids == list(chain(*ids_per_word)) and all(
        len(text.split()) == 1 for text in added
    )


def split_units(texts: pa.Array, by_word: bool) -> Words:
    """Split texts into independently tokenized units: words if `by_word`, otherwise whole texts."""
    return (
        Words.split(texts)
        if by_word
        else Words.of(texts, np.ones(len(texts), np.int64))
    )


def get_or_compute(
    cache: dict[bytes, Value],
    units: pa.Array,
    compute: Callable[[list[str]], list[Value]],
) -> list[Value]:
    """Return a value for each of the distinct `units`, computing only the cache misses."""
    keys = units.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    values = list(map(cache.get, keys))
    missing = [idx for idx, value in enumerate(values) if value is None]
    for idx, value in zip(
        missing, compute([keys[i].decode() for i in missing]), strict=True
    ):
        values[idx] = value
        if len(keys[idx]) <= _MAX_CACHED_LENGTH:
            cache[keys[idx]] = value
    # Evict the newest entries first, since frequent words tend to be cached early.
    while len(cache) > _MOST_REMEMBERED:
        for _ in range(_MOST_REMEMBERED // 4):
            cache.popitem()
    return values


class TextEncoder:
    """Encodes texts as token ids without adding special tokens."""

    def __init__(
        self, tokenizer: Tokenizer, cache: dict[bytes, bytes], dtype: np.dtype
    ):
        self._tokenizer = tokenizer
        self._memo = cache
        self._dtype = dtype
        self._by_word = ignores_white_space(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets."""
        units = split_units(texts, self._by_word)
        encode = self._encode_words if self._by_word else self._encode_texts
        encoded = pa.array(
            get_or_compute(self._memo, units.distinct, encode), pa.large_binary()
        )
        data, offsets = raw_bytes(encoded.take(units.codes))
        return data.view(self._dtype), offsets[units.offsets] // self._dtype.itemsize

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        all_ids = _encode_each(self._tokenizer, texts)
        return [np.array(ids, self._dtype).tobytes() for ids in all_ids]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches to reduce call overhead, then split the ids by token offset."""
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = lengths_to_offsets([len(word) + 1 for word in batch])
            bounds = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            data = np.array(encoding.ids, self._dtype).tobytes()
            encoded += [
                data[a:b] for a, b in pairwise((bounds * self._dtype.itemsize).tolist())
            ]
        return encoded


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
