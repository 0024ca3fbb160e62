"""Write part files in parallel and concatenate them into output files.

Paths are relative to the directory `uri`. Each part gets a unique name under `staging`, so task
retries are safe, and a file is renamed to its final path only once it is complete.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext

from reelbook.workers.stored_files import to_record_batches, open_filesystem

_CHUNK_BYTES = 2**22

_PART_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "part_no": pa.int32(),
        "part": pa.string(),
        "n_bytes": pa.int64(),
        "content_sha256": pa.string(),
    }
)


def write_parts(
    uri: str, staging: str, separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part per run of consecutive rows with the same `file`, joining their `text` with
    `separator`. Return each `part` path with its `part_no`, `n_bytes` and `content_sha256`.
    """
    filesystem = open_filesystem(uri)
    part_no = TaskContext.get().partitionId()
    task_dir = f"{staging}/{uuid.uuid4().hex}"
    filesystem.create_dir(task_dir)

    def write(file: str, runs: Iterable[tuple[str, bytes]]) -> dict:
        chunks = _intersperse_separator(([text] for _, text in runs), separator)
        return {
            "file": file,
            "part_no": part_no,
            **_write_part_file(filesystem, task_dir, chunks),
        }

    runs = (run for batch in batches for run in _concat_text_by_file(batch, separator))
    return to_record_batches(
        (write(*group) for group in groupby(runs, itemgetter(0))), _PART_SCHEMA
    )


def publish_files(
    uri: str,
    staging: str,
    target: str,
    separator: bytes,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's ordered `parts`, if any, into its `file` under `target`, and add the
    file's `n_bytes` and `content_sha256`. A single part is renamed without copying."""
    filesystem = open_filesystem(uri)

    def publish(row: dict) -> dict:
        if not row["parts"]:
            return row
        merged, *remaining_parts = row["parts"]
        if remaining_parts:
            contents = (_read(filesystem, part["part"]) for part in row["parts"])
            merged = _write_part_file(
                filesystem, staging, _intersperse_separator(contents, separator)
            )
        _rename_idempotently(filesystem, merged["part"], f"{target}/{row['file']}")
        return row | merged

    return to_record_batches(
        (publish(row) for batch in batches for row in batch.to_pylist()), schema
    )


def join_tables(
    uri: str, parts: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the CSV `parts` into a new file in their directory and yield its path as `part`.
    Expects one single-row batch. All parts must share the same header, which is written once.
    """
    filesystem = open_filesystem(uri)
    for _ in batches:
        header = next(_read(filesystem, parts[0])).partition(b"\n")[0] + b"\n"
        bodies = (_read(filesystem, part, start=len(header)) for part in parts)
        chunks = _intersperse_separator([[header], *bodies], b"")
        yield pa.RecordBatch.from_pylist(
            [_write_part_file(filesystem, posixpath.dirname(parts[0]), chunks)]
        )


def _concat_text_by_file(
    batch: pa.RecordBatch, separator: bytes
) -> Iterator[tuple[str, bytes]]:
    """Return each `file` in a batch with the concatenated `text` of its consecutive rows."""
    runs = pc.run_end_encode(batch["file"])
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
    texts = pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.binary()))
    return zip(
        runs.values.to_pylist(),
        pc.binary_join(texts, separator).to_pylist(),
        strict=True,
    )


def _intersperse_separator(
    streams: Iterable[Iterable[bytes]], separator: bytes
) -> Iterator[bytes]:
    for index, chunks in enumerate(streams):
        if index:
            yield separator
        yield from chunks


def _read(filesystem: fs.FileSystem, path: str, start: int = 0) -> Iterator[bytes]:
    with filesystem.open_input_file(path) as file:
        file.seek(start)
        while chunk := file.read(_CHUNK_BYTES):
            yield chunk


def _write_part_file(
    filesystem: fs.FileSystem, parent_dir: str, chunks: Iterable[bytes]
) -> dict:
    part_path = f"{parent_dir}/{uuid.uuid4().hex}"
    n_bytes = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(part_path) as file:
        for chunk in chunks:
            n_bytes += file.write(chunk)
            checksum.update(chunk)
    return {
        "part": part_path,
        "n_bytes": n_bytes,
        "content_sha256": checksum.hexdigest(),
    }


def _rename_idempotently(filesystem: fs.FileSystem, source: str, target: str) -> None:
    filesystem.create_dir(posixpath.dirname(target))
    try:
        filesystem.move(source, target)
    except OSError:
        # A previous attempt of this task may have already moved the file.
        source_info, target_info = filesystem.get_file_info([source, target])
        if source_info.is_file or not target_info.is_file:
            raise
