"""Utilities for Arrow batches and ragged arrays (concatenated sequences delimited by offsets)."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per slice. Vectorized code needs many times its input size in memory.
_SLICE_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean Arrow array to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly `_SLICE_BYTES` of `text`."""
    for batch in batches:
        slice_ids = (
            lengths_to_offsets(to_numpy(pc.binary_length(batch["text"])))[:-1]
            // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def replace_text(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return `batch` with its `text` column replaced by `columns`."""
    other_columns = {name: batch[name] for name in batch.schema.names if name != "text"}
    return pa.record_batch(other_columns | columns)


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading `args` of `func` for `applyInArrow`, which rejects `functools.partial`."""

    def apply(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return apply
