"""List and read files on workers, using any file system that Arrow supports."""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs

# Approximate size in bytes of each batch of file contents returned to Spark.
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096

_FILE_ENTRY_SCHEMA = pa.schema(
    {"file": pa.string(), "length": pa.int64(), "modified_ns": pa.int64()}
)


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop URI."""
    # Hadoop and Arrow use different URI schemes for S3.
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group `rows` into record batches with the given `schema`. Assumes that rows are small."""
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def list_folders(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each directory in the `file` column, relative to `uri`. Only files have a `length`."""
    filesystem = open_filesystem(uri)
    entries = (
        {
            "file": entry.path,
            "length": entry.size if entry.is_file else None,
            "modified_ns": entry.mtime_ns,
        }
        for batch in batches
        for directory in batch["file"].to_pylist()
        for entry in filesystem.get_file_info(fs.FileSelector(directory))
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
        and not entry.base_name.startswith((".", "_temporary"))
    )
    return to_record_batches(entries, _FILE_ENTRY_SCHEMA)


def read_files(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each `file` path, relative to `uri`, with the file's `content`."""
    filesystem = open_filesystem(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for stop, path in enumerate(batch["file"].to_pylist(), start=1):
            with filesystem.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or stop == len(batch):
                keys = batch[stop - len(contents) : stop].drop_columns("file")
                yield keys.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
