"""Read and write Arrow IPC stream files of fixed-length token sequences."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext

from reelbook.llm.workers.ragged import (
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    to_numpy,
)
from reelbook.llm.workers.tokenizing import TextEncoder
from reelbook.workers.stored_files import open_filesystem

_MAX_MAPPED_FILES = 512


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence length, token id dtype and end-of-document id, which is also used for padding."""

    sequence_length: int
    dtype: np.dtype
    end_id: int

    @property
    def schema(self) -> pa.Schema:
        """Arrow schema with one row per sequence: token ids, attention mask, and the ids and
        exclusive end positions of the documents that end in the sequence."""
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self.dtype), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )


class TokenFile:
    """Zero-copy random access to the sequences in a memory-mapped local file."""

    def __init__(self, path: str):
        self.table = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and bit-packed attention mask."""
        ids, mask = (
            self.table[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


class TokenFolder:
    """Random access to the sequences of all files in a local folder, in manifest order.

    Files are memory-mapped lazily, so instances can be sent to data loader worker processes.
    """

    def __init__(self, path: str):
        manifest = pq.read_table(f"{path}/manifest").sort_by("file_no")
        self._paths = [f"{path}/{name}" for name in manifest["file"].to_pylist()]
        self._offsets = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the same views as `TokenFile`. A negative `index` counts from the end."""
        index = range(len(self))[index]
        file_idx = self._offsets.searchsorted(index, "right") - 1
        return _open_token_file(self._paths[file_idx])[index - self._offsets[file_idx]]


@lru_cache(maxsize=_MAX_MAPPED_FILES)
def _open_token_file(path: str) -> TokenFile:
    return TokenFile(path)


class _Packer:
    """Packs documents into fixed-length sequences, emitting each one as soon as it is full."""

    def __init__(self, layout: SequenceLayout):
        self._layout = layout
        self._ids = np.empty(0, layout.dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)

    def add(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Buffer documents and return any completed sequences."""
        ends = len(self._ids) + offsets[1:] + np.arange(1, len(offsets))
        self._ids = np.concatenate(
            [self._ids, np.insert(ids, offsets[1:], self._layout.end_id)]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, ends])
        return self._take(
            len(self._ids) - len(self._ids) % self._layout.sequence_length
        )

    def finish(self) -> pa.RecordBatch:
        """Flush any remaining tokens as a padded sequence."""
        return self._take(len(self._ids))

    def _take(self, n_ids: int) -> pa.RecordBatch:
        length = self._layout.sequence_length
        ids = np.pad(
            self._ids[:n_ids], (0, -n_ids % length), constant_values=self._layout.end_id
        )
        offsets = self._ends.searchsorted(np.arange(0, len(ids) + 1, length), "right")
        n_docs = int(offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < n_ids), length
            ),
            to_list_array(self._doc_ids[:n_docs], offsets),
            to_list_array(
                ((self._ends[:n_docs] - 1) % length + 1).astype(np.int32), offsets
            ),
        ]
        self._ids, self._doc_ids = self._ids[n_ids:], self._doc_ids[n_docs:]
        self._ends = self._ends[n_docs:] - n_ids
        return pa.record_batch(columns, schema=self._layout.schema)


def write_stream(
    shared: Broadcast,
    layout: SequenceLayout,
    folder: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's texts into a new file in `folder` and yield its manifest entry.

    `shared` broadcasts a tokenizer and its cache. Each task attempt writes to a unique file name.
    """
    batch_iter = slice_batches(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    encoder = TextEncoder(*shared.value, layout.dtype)
    packer = _Packer(layout)
    file_no = TaskContext.get().partitionId()
    name = f"part-{file_no:06d}-{uuid.uuid4().hex}.arrows"
    sink = open_filesystem(folder).open_output_stream(name)
    n_documents = 0
    n_tokens = 0
    with sink, pa.ipc.new_stream(sink, layout.schema) as writer:
        for batch in chain([first_batch], batch_iter):
            ids, offsets = encoder.encode(batch["text"])
            writer.write_batch(packer.add(batch["doc_id"], ids, offsets))
            n_documents += len(batch)
            n_tokens += len(ids) + len(batch)
        writer.write_batch(packer.finish())
    entry = {
        "file_no": file_no,
        "file": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def read_streams(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each `file` as documents: `doc_id`, `start` (offset by its `first_token`) and `ids`."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with open_filesystem(folder).open_input_stream(entry["file"]) as source:
            yield from _unpack(pa.ipc.open_stream(source), entry["first_token"])


def _unpack(batches: Iterable[pa.RecordBatch], start: int) -> Iterator[pa.RecordBatch]:
    carryover = np.empty(0, "<u4")
    for batch in batches:
        ids, mask, doc_ids, doc_ends = (column.flatten() for column in batch.columns)
        rows = to_numpy(pc.list_parent_indices(batch["doc_ends"]))
        ends = (
            len(carryover)
            + rows * batch["input_ids"].type.list_size
            + to_numpy(doc_ends)
        )
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        ids = np.concatenate([carryover, to_numpy(ids)[to_numpy(mask)]])
        buffers = [
            None,
            pa.py_buffer((offsets * 4).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": packed_ids}
        )
        start = start + offsets[-1]
        carryover = ids[offsets[-1] :]
