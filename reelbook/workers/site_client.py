"""Call a user-supplied client for the remote site from Spark tasks."""

import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import Any, Protocol

import pyarrow as pa

from reelbook.workers.models import format_error

Records = Iterable[Mapping[str, Any]]

# Client methods that return a single record rather than many.
_SINGLE_RECORD_METHODS = {"video", "caption", "audio"}

# Approximate size in bytes of each result batch returned to Spark.
_BATCH_BYTES = 8 * 2**20

# Characters encoded per chunk. Long text is chunked since Python reserves four bytes per character.
_ENCODE_CHUNK_SIZE = 2**16

# Fast path for values that are certain to fit a type. Validating through Arrow is much slower.
_FAST_TYPE_CHECKS = {
    pa.string().id: lambda value: type(value) is str and value.isascii(),
    pa.binary().id: lambda value: type(value) is bytes,
    pa.int64().id: lambda value: type(value) is int and value.bit_length() < 64,
    pa.bool_().id: lambda value: type(value) is bool,
}


class SiteClient(Protocol):
    """Client for reading the site. Each method returns zero or more records and raises on failure.

    `ConnectionError` and `TimeoutError` are treated as transient. All other errors are permanent.
    """

    def entries(self, source_type: str, collection_key: str) -> Records:
        """Return each entry's `video_id`, in order. Use a generator to stream long lists."""

    def video(self, video_id: str) -> Records:
        """Return one record with `watch_url`, `title`, `author`, `length_s` and `view_count`."""

    def languages(self, video_id: str) -> Records:
        """Return the `lang_code` of each caption track."""

    def caption(self, video_id: str, lang_code: str) -> Records:
        """Return one record with the track's SubRip text in `srt`, as a string or UTF-8 bytes.
        Prefer bytes for long tracks: one emoji makes a string use four bytes per character.
        """

    def streams(self, video_id: str) -> Records:
        """Return `audio_only` and `size_bytes` for each downloadable file, in the site's order."""

    def audio(self, video_id: str, stream_no: int) -> Records:
        """Return one record with the file's bytes in `content`."""


@dataclass(frozen=True)
class Connection:
    """Site connection settings for tasks: a picklable client factory and a retry policy.

    A call that raises `ConnectionError` or `TimeoutError` before its first record is attempted up
    to `attempts` times, with exponential backoff that starts at `pause_s` and doubles.
    """

    open_client: Callable[[], SiteClient]
    attempts: int = 3
    pause_s: float = 1.0

    def call(
        self, method: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Call `method` with each row's columns as arguments, using one client per task.

        Each output record includes the input columns and its zero-based `position`. A failed or
        empty call ends with a row that has a null position. On failure, that row holds the
        `fetch_error` and whether it is transient (`may_pass`). A record that does not match
        `schema` fails its call.
        """
        get_client = cache(self.open_client)
        types = dict(zip(schema.names, schema.types, strict=True))
        rows, buffered_bytes = [], 0
        for batch in batches:
            for key in batch.to_pylist():
                fetch = partial(_fetch_validated_records, get_client(), method, types)
                for record in self._records(fetch, key.values()):
                    rows.append({**record, **key})
                    buffered_bytes += sum(
                        _estimate_size(value) for value in rows[-1].values()
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield from _split_last_row_batch(rows, schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(
        self, fetch: Callable[..., Records], arguments: Iterable[Any]
    ) -> Records:
        for attempt in range(1, self.attempts + 1):
            position = 0
            try:
                for record in fetch(*arguments):
                    yield {**record, "position": position}
                    position += 1
                if position == 0:
                    yield {}
                return
            except Exception as error:
                is_transient = isinstance(error, (ConnectionError, TimeoutError))
                if not is_transient or position > 0 or attempt == self.attempts:
                    yield {"fetch_error": format_error(error), "may_pass": is_transient}
                    return
            time.sleep(self.pause_s * 2 ** (attempt - 1))


def _fetch_validated_records(
    client: SiteClient, method: str, types: Mapping[str, pa.DataType], *arguments
) -> Records:
    records = getattr(client, method)(*arguments)
    for record in list(records)[:1] if method in _SINGLE_RECORD_METHODS else records:
        for name, dtype in types.items():
            value = record.get(name)
            if value is None or (
                dtype.id in _FAST_TYPE_CHECKS and _FAST_TYPE_CHECKS[dtype.id](value)
            ):
                continue
            convert = (
                _to_singleton_array
                if _estimate_size(value) >= _BATCH_BYTES
                else pa.scalar
            )
            try:
                convert(value, dtype)
            except (ValueError, TypeError, OverflowError) as error:
                raise TypeError(f"{name} is no {dtype}") from error
        yield record


def _split_last_row_batch(
    rows: list[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch `rows`, emitting the last separately to avoid a copy, as it may be arbitrarily large."""
    *preceding_rows, last_row = rows
    if preceding_rows:
        yield pa.RecordBatch.from_pylist(preceding_rows, schema)
    columns = [
        _to_singleton_array(last_row.get(field.name), field.type) for field in schema
    ]
    yield pa.record_batch(columns, schema=schema)


def _to_singleton_array(value: Any, kind: pa.DataType) -> pa.Array:
    """Build a validated one-element array. Bytes are zero-copy, and strings are copied once."""
    if kind not in (pa.string(), pa.binary()) or not isinstance(value, (str, bytes)):
        return pa.array([value], kind)
    data = _encode_utf8(value) if isinstance(value, str) else value
    _, offsets = pa.array([0, len(data)], pa.int32()).buffers()
    array = pa.Array.from_buffers(kind, 1, [None, offsets, pa.py_buffer(data)])
    array.validate(full=True)
    return array


def _encode_utf8(text: str) -> bytearray:
    data = bytearray()
    for start in range(0, len(text), _ENCODE_CHUNK_SIZE):
        data += text[start : start + _ENCODE_CHUNK_SIZE].encode()
    return data


def _estimate_size(value: Any) -> int:
    return 64 + (sys.getsizeof(value) if isinstance(value, (str, bytes)) else 0)
