"""Count words, encode texts as vocabulary ranks, and train and apply the window network.

Words are identified by their 64-bit hash. An encoded text stores its `ranks` as bytes. Words
missing from the broadcast vocabulary get rank `unknown`; `rare_ranks` lists their ranks in order.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from reelbook.llm.workers.ragged import (
    to_list_array,
    raw_bytes,
    replace_text,
    slice_batches,
    segment_sums,
    to_numpy,
)
from reelbook.llm.workers.window_network import WindowNetwork, build_context_windows
from reelbook.llm.workers.words import Words

# First-byte lower bounds for digits, uppercase, lowercase, non-ASCII Latin and other scripts.
_FIRST_BYTE_BOUNDS = np.frombuffer(b"0Aa\x80\xc9", np.uint8)

_SLICES_PER_COUNT = 16


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts (`word`, `form`, `count`), aggregated a few slices at a time."""
    slice_counts = map(_count_slice, slice_batches(batches))
    while tables := list(islice(slice_counts, _SLICES_PER_COUNT)):
        counts = pa.concat_tables(tables)
        grouped = counts.group_by("word", use_threads=False)
        totals = grouped.aggregate([("form", "min"), ("count", "sum")])
        yield from totals.rename_columns(
            {"form_min": "form", "count_sum": "count"}
        ).to_batches()


def encode_batches(
    common: Broadcast, unknown: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `ranks`, using the sorted word hashes and ranks in `common`. If `common`
    covers only part of the vocabulary, `rare_words` lists the words that still need a lookup.
    """
    vocab_hashes, vocab_ranks = (np.append(column, unknown) for column in common.value)
    dtype = _rank_type(unknown)
    for batch in slice_batches(batches):
        words = Words.split(batch["text"])
        hashes = words.hashes().view(np.int64)
        # Search in sorted order for better cache locality.
        sort_order = np.argsort(hashes)
        indices = np.empty_like(hashes)
        indices[sort_order] = vocab_hashes[:-1].searchsorted(hashes[sort_order])
        ranks = np.where(
            vocab_hashes[indices] == hashes, vocab_ranks[indices], unknown
        ).astype(dtype)
        rare_words = words.where((ranks == unknown) & (len(vocab_hashes) <= unknown))
        buffers = map(
            pa.py_buffer, (words.offsets * dtype.itemsize, ranks[words.codes])
        )
        encoded = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, *buffers])
        yield replace_text(
            batch,
            ranks=encoded.cast(pa.binary()),
            rare_words=to_list_array(hashes[rare_words.codes], rare_words.offsets),
        )


def train_shard(
    network: WindowNetwork, start: Broadcast, pace: float, shard: pa.Table
) -> pa.Table:
    """Train on `shard` from the `start` weights; return one row with `weights` and `n_words`."""
    shard_id = shard["shard"][0].as_py()
    (texts,) = shard.sort_by("text_key").combine_chunks().to_batches()
    ranks, offsets = _decode(network, texts)
    windows = build_context_windows(ranks, offsets, network.reach)
    return _model_row(
        shard_id, len(ranks), network.train(start.value, windows, pace, seed=shard_id)
    )


def average_models(models: pa.Table) -> pa.Table:
    """Average the `weights` of one `group` into a single row, weighted by `n_words`."""
    n_words = models["n_words"].to_numpy()
    fractions = (
        n_words / n_words.sum()
        if n_words.any()
        else np.full(len(models), 1 / len(models))
    )
    mean = sum(
        fractions[row] * np.frombuffer(models["weights"][row].as_buffer(), np.float32)
        for row in np.argsort(models["shard"].to_numpy())
    )
    return _model_row(
        models["group"][0].as_py(), int(n_words.sum()), mean.astype(np.float32)
    )


def score_batches(
    network: WindowNetwork, weights: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `text_key`, `n_words` and `log_likelihood` of each encoded text."""
    for batch in batches:
        ranks, offsets = _decode(network, batch)
        windows = build_context_windows(ranks, offsets, network.reach)
        word_log_probs = network.log_probabilities(weights.value, windows)
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "n_words": np.diff(offsets),
                "log_likelihood": segment_sums(word_log_probs, offsets, np.float64),
            }
        )


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    words = Words.split(batch["text"])
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    columns = {
        "word": words.hashes().view(np.int64),
        "form": _word_shapes(words),
        "count": counts,
    }
    return pa.table(columns).filter(counts > 0)


def _word_shapes(words: Words) -> np.ndarray:
    """Pack each distinct word's first-byte class and last two bytes into an integer."""
    data, offsets = raw_bytes(words.distinct)
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1]
    stops = offsets[1:]
    first_classes = _FIRST_BYTE_BOUNDS.searchsorted(data[starts], "right")
    return (first_classes * 256 + data[stops - 1]) * 256 + data[
        np.maximum(stops - 2, starts)
    ]


def _rank_type(unknown: int) -> np.dtype:
    return np.min_scalar_type(unknown).newbyteorder("<")


def _decode(
    network: WindowNetwork, texts: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks of encoded texts as a ragged array, with rare ranks filled in."""
    unknown = network.n_words - 1
    (data, offsets), dtype = raw_bytes(texts["ranks"]), _rank_type(unknown)
    ranks = data.view(dtype).astype(np.int64)
    if len(rare_ranks := to_numpy(texts["rare_ranks"].flatten())):
        ranks[ranks == unknown] = rare_ranks
    return ranks, offsets // dtype.itemsize


def _model_row(shard: int, n_words: int, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": [shard], "n_words": [n_words], "weights": [weights.tobytes()]}
    )
