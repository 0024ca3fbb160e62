"""Per-key streaming state that Spark's built-in aggregates cannot represent.

Each state is updated in two steps. The first pre-aggregates before the shuffle, emitting one row
per key and Arrow batch to keep hot keys small. The second merges those rows into the key's state.
Tracks use a Spark aggregate for the merge, as there are too many to call Python for each.
"""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

PandasBatches = Iterable[pd.DataFrame]
Cue = tuple[int, str]
Burst = tuple[int, int, int]

CUES_TYPE = "array<struct<no: long, text: string>>"
TRACK_STATE_SCHEMA = f"last_cue_no long, last_end_ms long, opening {CUES_TYPE}"
BURST_STATE_SCHEMA = "bursts array<struct<first: long, last: long, count: long>>"


def combine_cues(
    n_words: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate cues with normalized `text` into one `TRACK_STATE_SCHEMA` row per track."""
    for batch in batches:
        tracks = _collect_lists_by_key(batch, ["cue_no", "end_ms", "text"])
        for track in tracks:
            track["last_cue_no"], track["last_end_ms"] = max(track["cue_no"]), max(
                track["end_ms"]
            )
            track["opening"] = _get_opening_cues(
                zip(track["cue_no"], track["text"], strict=True), n_words
            )
        yield pa.RecordBatch.from_pylist(tracks, schema)


def combine_requests(
    gap: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate request `time` values into one `BURST_STATE_SCHEMA` row per collection."""
    for batch in batches:
        collections = _collect_lists_by_key(batch, ["time"])
        for collection in collections:
            collection["bursts"] = _merged(
                ((time, time, 1) for time in collection["time"]), gap
            )
        yield pa.RecordBatch.from_pylist(collections, schema)


def advance_bursts(gap: int, parts: PandasBatches, state: GroupState) -> list[tuple]:
    """Merge `parts` into `state` and return the changed bursts. Removed ones have a count of 0."""
    previous = [tuple(burst) for burst in state.get[0]] if state.exists else []
    incoming = (
        burst for part in parts for bursts in part["bursts"] for burst in bursts
    )
    updated = _merged(
        [*previous, *((new["first"], new["last"], new["count"]) for new in incoming)],
        gap,
    )
    state.update((updated,))
    tombstones = [(first, last, 0) for first, last, _ in set(previous) - set(updated)]
    return [*tombstones, *(set(updated) - set(previous))]


def advance_key(
    advance: Callable,
    names: list[str],
    key: tuple,
    parts: PandasBatches,
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Yield the rows from `advance`, prefixed with `key`, as a DataFrame with columns `names`."""
    yield pd.DataFrame([(*key, *row) for row in advance(parts, state)], columns=names)


def _collect_lists_by_key(batch: pa.RecordBatch, value_cols: list[str]) -> list[dict]:
    key_cols = [name for name in batch.schema.names if name not in value_cols]
    grouped = pa.table(batch).group_by(key_cols, use_threads=False)
    aggregated = grouped.aggregate([(name, "list") for name in value_cols])
    return aggregated.rename_columns(
        {f"{name}_list": name for name in value_cols}
    ).to_pylist()


def _get_opening_cues(cues: Iterable[Cue], n_words: int) -> list[Cue]:
    """Return the cues covering the first `n_words`. Late cues can evict cues, never restore them."""
    opening_cues = []
    for cue_no, text in sorted({cue for cue in cues if cue[1]}):
        if n_words <= 0:
            break
        opening_cues.append((cue_no, text))
        n_words -= text.count(" ") + 1
    return opening_cues


def _merged(bursts: Iterable[Burst], gap: int) -> list[Burst]:
    """Sort `bursts` and merge those that are at most `gap` apart."""
    merged = []
    for first, last, count in sorted(bursts):
        if merged and first - merged[-1][1] <= gap:
            first, prev_last, prev_count = merged.pop()
            last = max(last, prev_last)
            count = count + prev_count
        merged.append((first, last, count))
    return merged
