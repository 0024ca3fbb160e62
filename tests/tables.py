"""Helpers for building small landing tables in tests."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.sources.schemas import TABLES

SITE = "https://videosite.example"


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight UTC on 3 March 2025."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minutes)


def playlist_url(key: str) -> str:
    return f"{SITE}/playlist?list={key}"


def video(
    video_id, title="t", author="a", length_s=61, view_count=1000, fetch_error=None
) -> tuple:
    return (
        video_id,
        f"watch/{video_id}",
        title,
        author,
        length_s,
        view_count,
        fetch_error,
    )


def make_fetch_row(fetch_id, video_id, minute, **fields) -> tuple:
    return fetch_id, *video(video_id, **fields), at(minute), at(fetch_id)


def crawl(crawl_id, key, minute, video_ids, fetch_error=None) -> tuple:
    return crawl_id, "Playlist", key, video_ids, fetch_error, at(minute), at(crawl_id)


def make_playlist_rows(key, video_ids) -> list[tuple]:
    return [
        ("Playlist", key, position, video_id)
        for position, video_id in enumerate(video_ids)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def evaluate_column_function(
    spark: SparkSession, func, values, data_type: str = "string"
) -> list:
    """Apply a Column function to `values` and return the results in input order."""
    df = make_df(spark, enumerate(values), f"index int, value {data_type}").repartition(
        1
    )
    results = df.select("index", func(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def write_tables(folder: Path, **tables) -> str:
    assert set(tables) <= set(TABLES)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_inbox_file(inbox_dir: Path, table_name: str, rows) -> Path:
    """Write `rows` to a new Parquet file in a stream's input directory."""
    inbox_dir.mkdir(exist_ok=True)
    path = inbox_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, TABLES[table_name]), path)
    return path


def make_all_outcome_tables() -> dict[str, list[tuple]]:
    """Build tables for a playlist `P` with one video per possible entry or summary outcome.

    Requests 1 and 2 reference the playlist, and request 3 references the channel `@c`, which shares
    one video with it. The remaining requests do not resolve. The model must receive exactly the
    audio in `AUDIO_PAYLOADS`.
    """
    valid_ids = "caption broken empty spoken silent mute lost garbled".split()
    ids_with_audio = ["caption", "broken", "empty", "spoken", "unlisted", "no_views"]
    urls = [playlist_url("P"), playlist_url("P"), f"{SITE}/@c", playlist_url("gone")]
    urls += [
        f"{SITE}/@c/playlists",
        f"{SITE}/watch?v=spoken",
        "elsewhere.test/@c",
        None,
    ]
    return {
        "url_requests": [(n, url, at(n), at(n)) for n, url in enumerate(urls, 1)],
        "collection_items": [
            *make_playlist_rows(
                "P", [*valid_ids, "private", "no_length", "no_views", "absent"]
            ),
            ("Channel", "@c", 0, "spoken"),
        ],
        "videos": [
            *map(video, [*valid_ids, "unlisted"]),
            video("private", fetch_error="is private"),
            video("no_length", length_s=None),
            video("no_views", view_count=None),
        ],
        "caption_tracks": [
            (
                "caption",
                "vi",
                "1\n00:00:00,000 --> 00:00:01,000\n<i>xin</i> chào",
                None,
            ),
            ("caption", "a.en", "less preferred", None),
            ("broken", "en", None, "timed out"),
            ("broken", "vi", "not tried", None),
            ("empty", "en", "<i></i>", None),
            ("empty", "vi", "not tried", None),
        ],
        "media_streams": [
            (video_id, stream_no, stream_no > 0 and video_id != "mute", 10 - stream_no)
            for video_id in [*valid_ids, "unlisted", "no_views"]
            for stream_no in range(3)
        ],
        "audio": [
            *(
                (video_id, 1, f"<{video_id}>\0\0aloud".encode())
                for video_id in ids_with_audio
            ),
            ("spoken", 2, b"a later stream"),
            ("silent", 1, b"\0\0"),
            ("lost", 2, b"a later stream"),
            ("garbled", 1, b"\xff"),
        ],
    }


AUDIO_PAYLOADS = [b"\0\0", b"<empty>\0\0aloud", b"<spoken>\0\0aloud", b"\xff"]
