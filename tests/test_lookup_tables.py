"""Test that lookups, including those in streaming micro-batches, prune buckets by key."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from reelbook.plans.catalog.updates import StoredVideos
from reelbook.sources.lookup_tables import KeyedLookupTable, LookupTable
from reelbook.sources.schemas import TABLES
from reelbook.sources.stored_tables import AppendTable, KeyedTable
from reelbook.streaming.feed import Feed
from reelbook.streaming.readings import stream_video_status
from reelbook.streaming.requests import stream_video_report
from reelbook.streaming.summaries import stream_transcription
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.stopping import Stopped, interrupt_before_commit
from tests.tables import (
    at,
    write_inbox_file,
    make_fetch_row,
    make_df,
    make_playlist_rows,
    playlist_url,
    video,
)

SCHEMA = "key bigint, value string"
NAMES = [f"v{n}" for n in range(250)]


def make_range_df(spark, *bounds):
    return spark.range(*bounds, 1, 2).selectExpr("id as key", "string(id) as value")


@contextmanager
def counting_rows_opened(kind=LookupTable):
    """Yield a list that records the total row count of the files in each lookup table scan."""
    row_counts, original_scan = [], kind._scan

    def count_and_scan(table, directories):
        files = (
            file
            for directory in directories
            for file in Path(directory).rglob("*.parquet")
        )
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return original_scan(table, directories)

    with mock.patch.object(kind, "_scan", count_and_scan):
        yield row_counts


def test_lookup_scans_one_small_bucket_per_key_and_commit(strained, output):
    table = LookupTable(strained, output, SCHEMA, ["key"])
    for commit_id, bounds in enumerate([(0, 250), (250, 250), (250, 310)]):
        table.append(commit_id, make_range_df(strained, *bounds))
    table.append(1, make_range_df(strained, 900, 910))

    reopened = LookupTable(strained, output, SCHEMA, ["key"])
    keys_df = make_df(strained, [(7,), (7,), (300,), (900,), (None,)], "key int")
    with counting_rows_opened() as rows_per_scan:
        assert collect_sorted_rows(reopened.read(matching=keys_df)) == [
            (7, "7"),
            (300, "300"),
        ]
    assert sum(rows_per_scan) < 50
    assert collect_sorted_rows(reopened.lacking(keys_df)) == [(None,), (900,)]
    assert collect_sorted_rows(
        reopened.read(make_range_df(strained, 0, 40))
    ) == collect_sorted_rows(make_range_df(strained, 0, 40))
    assert collect_sorted_rows(reopened.read()) == collect_sorted_rows(
        make_range_df(strained, 0, 310)
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(strained, output):
    def open_table():
        return LookupTable(strained, output, SCHEMA, ["key"])

    def count_segments():
        return len({Path(file).parents[1] for file in open_table().read().inputFiles()})

    with mock.patch("reelbook.sources.lookup_tables._MERGED_AT_ONCE", 2):
        open_table().append(0, make_range_df(strained, 0, 5))
        with interrupt_before_commit(f"{output}/_merged", 3), pytest.raises(Stopped):
            open_table().append(3, make_range_df(strained, 5, 10))
        table = open_table()
        segment_counts = [count_segments()]
        for commit_id in range(4, 8):
            table.append(
                commit_id,
                make_range_df(strained, 5 * commit_id - 10, 5 * commit_id - 5),
            )
            segment_counts.append(count_segments())

    assert segment_counts == [2, 3, 1, 2, 2]
    expected_df = make_range_df(strained, 0, 30)
    parquet_df = strained.read.parquet(output).select("key", "value")
    for df in (table.read(), open_table().read(matching=expected_df), parquet_df):
        assert collect_sorted_rows(df) == collect_sorted_rows(expected_df)
    with pytest.raises(ValueError, match="commits after 2"):
        table.append(2, expected_df)


def test_appends_to_existing_unbucketed_table(strained, output):
    AppendTable(strained, output, SCHEMA).append(0, make_range_df(strained, 0, 20))
    table = LookupTable(strained, output, SCHEMA, ["key"])
    table.append(table.next_commit(), make_range_df(strained, 20, 40))
    assert collect_sorted_rows(
        table.read(matching=make_range_df(strained, 19, 21))
    ) == [(19, "19"), (20, "20")]


@pytest.fixture
def spoken_dir(land):
    return land(
        url_requests=[
            (n, playlist_url(key), at(0), at(0)) for n, key in enumerate(["all", "two"])
        ],
        collection_items=make_playlist_rows("all", NAMES[1:])
        + make_playlist_rows("two", NAMES[:2]),
        videos=map(video, NAMES),
        media_streams=[(video_id, 0, True, 1) for video_id in NAMES],
        audio=[(video_id, 0, video_id.encode()) for video_id in NAMES],
    )


@pytest.mark.parametrize(
    ("job", "table", "n_late", "sql", "columns"),
    [
        (stream_video_report, "url_requests", 1, "video_report", ["*"]),
        (stream_transcription, "audio", 2, "summarize_videos", ["video_id", "Summary"]),
    ],
)
def test_small_batch_avoids_full_history_scan(
    strained, spoken_dir, model, tmp_path, job, table, n_late, sql, columns
):
    def process_batch(rows):
        write_inbox_file(tmp_path / "inbox", table, rows)
        options = {
            "feed": Feed(str(tmp_path / "inbox")),
            "output": str(tmp_path / "out"),
        }
        return job(strained, spoken_dir, load_model=model.load, **options)

    input_rows = collect_sorted_rows(pq.read_table(f"{spoken_dir}/{table}.parquet"))
    process_batch(input_rows[:-1])
    with counting_rows_opened() as rows_per_scan:
        result_df = process_batch(input_rows[-n_late:])
    rows_per_lookup = (
        rows_per_scan if job is stream_video_report else rows_per_scan[:-1]
    )
    assert 0 < max(rows_per_lookup) < len(NAMES) / 10
    assert collect_sorted_rows(result_df.select(*columns)) == get_sql_rows(
        sql, spoken_dir
    )
    assert model.heard == sorted(video_id.encode() for video_id in NAMES)


def test_compaction_drops_superseded_rows_and_preserves_deletes(strained, output):
    commits = [
        ([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (4, "a")], []),
        ([(1, None)], [1]),
        ([(5, "a")], [2]),
        ([], [3, 9]),
        ([(2, "b"), (2, "c")], [4]),
        ([(5, "b")], []),
    ]
    expected = []
    with mock.patch("reelbook.sources.lookup_tables._MERGED_AT_ONCE", 2):
        for commit_id, (rows, deleted_keys) in enumerate(commits):
            table = KeyedLookupTable(strained, output, SCHEMA, ["key"])
            deleted_keys_df = make_df(strained, zip(deleted_keys), "key int")
            table.upsert(commit_id, make_df(strained, rows, SCHEMA), deleted_keys_df)
            affected_keys = {*deleted_keys, *(key for key, _ in rows)}
            expected = sorted(
                [row for row in expected if row[0] not in affected_keys] + rows
            )
            assert collect_sorted_rows(table.read()) == expected

    reopened = KeyedLookupTable(strained, output, SCHEMA, ["key"])
    assert collect_sorted_rows(reopened.read(make_range_df(strained, 2, 5))) == [
        (2, "b"),
        (2, "c"),
    ]
    assert collect_sorted_rows(reopened.lacking(make_range_df(strained, 2, 6))) == [
        (3, "3"),
        (4, "4"),
    ]
    assert strained.read.parquet(f"{output}/_merged/commit=3").count() == 3


def test_upsert_resumes_from_unbucketed_keyed_table_snapshot(spark, output):
    unbucketed = KeyedTable(spark, output, SCHEMA, ["key"], snapshot_every=1)
    unbucketed.upsert(0, make_range_df(spark, 0, 3))
    unbucketed.upsert(1, make_range_df(spark, 3, 4), cleared=make_range_df(spark, 0, 2))
    table = KeyedLookupTable(spark, output, SCHEMA, ["key"])
    table.upsert(table.next_commit(), make_df(spark, [(3, "new")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(2, "2"), (3, "new")]


def test_small_merge_avoids_full_catalog_scan(strained, output):
    stored_videos = StoredVideos(strained, output)
    stored_videos.start_from(make_df(strained, map(video, NAMES), TABLES["videos"]))
    with counting_rows_opened(KeyedLookupTable) as rows_per_scan:
        stored_videos.merge(
            make_df(
                strained,
                [make_fetch_row(1, "v7", 0, title="new")],
                TABLES["video_fetches"],
            )
        )
    assert 0 < sum(rows_per_scan) < len(NAMES) / 10
    assert collect_sorted_rows(
        stored_videos.table.read().select("video_id", "title", "change")
    ) == sorted(
        (video_id, "new", "updated") if video_id == "v7" else (video_id, "t", "kept")
        for video_id in NAMES
    )


def test_small_batch_avoids_full_scan_of_unresolved_failures(
    strained, empty_dir, tmp_path, output
):
    def process_batch(fetches):
        write_inbox_file(tmp_path / "inbox", "video_fetches", fetches)
        feed = Feed(str(tmp_path / "inbox"))
        return stream_video_status(strained, empty_dir, feed=feed, output=output)

    process_batch(
        [
            make_fetch_row(n, video_id, 0, fetch_error="down")
            for n, video_id in enumerate(NAMES)
        ]
    )
    with counting_rows_opened(KeyedLookupTable) as rows_per_scan:
        statuses_df = process_batch(
            [
                make_fetch_row(900, "v1", 1),
                make_fetch_row(901, "v2", 1, fetch_error="down"),
            ]
        )
    assert 0 < sum(rows_per_scan) < len(NAMES) / 8
    failure_counts = dict(
        collect_sorted_rows(statuses_df.select("video_id", "n_failures_since"))
    )
    assert failure_counts == dict.fromkeys(NAMES, 1) | {"v1": 0, "v2": 2}
