"""Bucketed tables match unbucketed results and filter rows before any shuffle."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from reelbook import workspace
from reelbook.cli import find_jobs
from reelbook.operators.report_store import ReportStore
from reelbook.plans.catalog.layout import bucket_catalog, refresh_catalog
from reelbook.plans.reports.report import video_report
from reelbook.sources.bucketed_tables import BucketedTable
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import LOOKUP_KEYS, TABLES, VIDEO_KEY, SECONDARY_KEYS
from reelbook.streaming.feed import Feed
from reelbook.streaming.requests import stream_video_report
from tests.comparing import (
    get_final_plan,
    get_formatted_plan,
    collect_sorted_rows,
    get_sql_rows,
)
from tests.stopping import Stopped, interrupt_before_commit
from tests.tables import (
    at,
    crawl,
    write_inbox_file,
    make_all_outcome_tables,
    make_fetch_row,
    make_df,
    make_playlist_rows,
    playlist_url,
    video,
)

SQL_NAME_BY_JOB = {
    "stream_video_report": "video_report",
    "single_url_report": "single_url_report",
    "list_videos": "list_videos",
    "resolve_transcript": "resolve_transcript",
    "summarize_video_urls": "summarize_video_urls",
    "export_subtitle_files": "export_subtitle_files",
}
CUES = [(name, "en", n, 0, 0, "text") for name in "ab" for n in range(20)]


class CueTable:
    """A bucketed cue table, reopened for each operation to simulate separate runs."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    def opened(self, n_buckets=3):
        return BucketedTable(
            self.spark, self.path, TABLES["caption_cues"], VIDEO_KEY, n_buckets
        )

    def fill(self, cues, n_buckets=3):
        df = make_df(self.spark, cues, TABLES["caption_cues"])
        return collect_sorted_rows(
            self.opened(n_buckets).fill(df, SECONDARY_KEYS["caption_cues"])
        )

    def rows(self):
        """Return all rows, asserting that a lookup of every key matches a full scan."""
        table = self.opened()
        rows = collect_sorted_rows(table.read())
        assert (
            collect_sorted_rows(
                table.having(make_df(self.spark, "ab", "video_id string"))
            )
            == rows
        )
        return rows

    def files(self):
        return set(Path(self.path).glob("part-*"))


@pytest.fixture
def cue_table(strained, tmp_path):
    return CueTable(strained, str(tmp_path / "caption_cues.parquet"))


@pytest.fixture(scope="module")
def bucketed_dir(strained, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("bucketed") / "it's laid out")
    bucket_catalog(strained, awkward_dir, n_buckets=5, output=output_dir)
    return output_dir


def get_scan_ancestors(plan, column):
    """Yield the ancestors of each scan of `column`, nearest first, omitting Project and Filter."""
    tree = re.findall(
        r"^([ :+-]*)(?:\* )?(\w+).*\((\d+)\)$", plan.partition("\n\n")[0], re.M
    )
    scan_ids = re.findall(
        rf"^\((\d+)\) Scan parquet.*\nOutput .*\b{column}#", plan, re.M
    )
    ancestors = []
    for indent, node, node_id in tree:
        ancestors[len(indent) // 3 :] = [node]
        if node_id in scan_ids:
            yield [
                name for name in ancestors[-2::-1] if name not in ("Project", "Filter")
            ]


def test_job_results_match_unbucketed_tables(strained, awkward_dir, bucketed_dir):
    def assert_matches_sql(job_name):
        result_df = find_jobs()[job_name](strained, bucketed_dir)
        assert collect_sorted_rows(result_df) == get_sql_rows(
            SQL_NAME_BY_JOB[job_name], awkward_dir
        ), job_name

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, SQL_NAME_BY_JOB))
    assert not strained.catalog.listTables()


def test_report_joins_bucketed_tables_before_shuffling(
    strained, awkward_dir, bucketed_dir
):
    with (
        mock.patch("reelbook.sources.bucketed_tables._MOST_NAMED_SLOTS", 0),
        mock.patch.object(
            workspace, "write_table", wraps=workspace.write_table
        ) as mock_write_table,
    ):
        plans = []
        mock_write_table.side_effect = (
            lambda df, _: plans.append(get_formatted_plan(df)) or mock.DEFAULT
        )
        report_df = video_report(strained, bucketed_dir)
    assert collect_sorted_rows(report_df) == get_sql_rows("video_report", awkward_dir)

    for column in ("start_ms", "srt", "audio_only", "content"):
        scan_ancestors = [
            nodes for plan in plans for nodes in get_scan_ancestors(plan, column)
        ]
        assert scan_ancestors and all(
            nodes[0] == "ShuffledHashJoin" for nodes in scan_ancestors
        ), column
    assert [nodes[1] for nodes in scan_ancestors] == ["MapInArrow"]


def test_small_key_lookup_prunes_buckets(strained, bucketed_dir):
    catalog = Catalog(strained, bucketed_dir)
    first_row, *_ = collect_sorted_rows(catalog["audio"])
    lookup_keys = [first_row[:2], first_row[:2], (first_row[0], None)]
    matched_df = catalog.having(
        "audio", make_df(strained, lookup_keys, "video_id string, stream_no int")
    )
    assert "SelectedBucketsCount: 1 out of 5" in get_final_plan(matched_df)
    assert collect_sorted_rows(matched_df) == [first_row]


def test_skewed_key_spans_all_buckets_and_lookup_returns_all_its_rows(
    strained, land, output
):
    cues = [("live", "en", n, 0, 0, "text") for n in range(400)] + [
        ("short", "en", 0, 0, 0, None)
    ]
    stats_df = bucket_catalog(
        strained, land(caption_cues=cues * 2), n_buckets=4, output=output
    )
    assert collect_sorted_rows(stats_df) == [("caption_cues", 401, 2, 400)]
    files = list(Path(output, "caption_cues.parquet").glob("part-*"))
    assert len(files) == 4
    assert all(pq.read_metadata(file).num_rows < 200 for file in files)

    catalog = Catalog(strained, output)
    skewed_key_df = make_df(strained, [("live",)], "video_id string")
    assert (
        collect_sorted_rows(catalog.narrowed_to(skewed_key_df)["caption_cues"])
        == cues[:-1]
    )
    assert catalog.having("videos", skewed_key_df).isEmpty()
    assert catalog.having("caption_cues", skewed_key_df.limit(0)).isEmpty()
    assert all(catalog.bucketed(name).n_buckets == 4 for name in LOOKUP_KEYS)


def test_inserts_new_rows_incrementally(cue_table):
    assert cue_table.fill(CUES[:2]) == [(*cue[:3], "inserted") for cue in CUES[:2]]
    assert cue_table.rows() == CUES[:2]
    initial_files = cue_table.files()
    assert cue_table.fill(CUES + CUES[:5]) == [
        (*cue[:3], "inserted") for cue in CUES[2:]
    ]
    assert cue_table.rows() == CUES
    assert initial_files < cue_table.files()
    with pytest.raises(FileExistsError, match="not a table of 4 buckets"):
        cue_table.fill(CUES, n_buckets=4)


def test_rewrites_only_changed_slots_with_snapshot_isolation(cue_table):
    cue_table.fill(CUES)
    snapshot = cue_table.opened()
    initial_files = cue_table.files()
    assert collect_sorted_rows(snapshot.read()) == CUES

    updated_cues = [(*CUES[0][:-1], None), *CUES[1:-1]]
    assert cue_table.fill(updated_cues) == [
        ("a", "en", 0, "updated"),
        ("b", "en", 19, "deleted"),
    ]
    assert cue_table.rows() == updated_cues
    assert collect_sorted_rows(snapshot.read()) == CUES
    files = cue_table.files()
    assert (
        sum(pq.read_metadata(file).num_rows for file in files - initial_files)
        < len(CUES) / 3
    )
    (ancestors,) = get_scan_ancestors(
        get_formatted_plan(cue_table.opened().read()), "start_ms"
    )
    assert ancestors == ["ShuffledHashJoin", "AdaptiveSparkPlan"]

    assert cue_table.fill(updated_cues) == []
    assert cue_table.files() == files
    for rows in ([], CUES):
        cue_table.fill(rows)
        assert cue_table.rows() == rows


def test_change_detection_avoids_sort_aggregate_and_detects_swapped_values(
    strained, output
):
    table = BucketedTable(strained, output, TABLES["videos"], VIDEO_KEY, 2)
    before = [video("a:1}", title="x", author=None), video("same")]
    after = [video("a:1}", title=None, author="x"), video("same")]
    table.fill(make_df(strained, before, table.schema), [])
    updated_df = make_df(strained, after, table.schema)
    assert "SortAggregate" not in get_formatted_plan(
        replace(table)._compare(updated_df, VIDEO_KEY)
    )
    assert collect_sorted_rows(table.fill(updated_df, [])) == [("a:1}", "updated")]
    assert collect_sorted_rows(table.read()) == after


def test_uncommitted_writes_are_not_visible(cue_table):
    with interrupt_before_commit(cue_table.path, 0), pytest.raises(Stopped):
        cue_table.fill(CUES)
    with pytest.raises(FileNotFoundError, match="never finished"):
        cue_table.opened().read()
    cue_table.fill(CUES[:25])

    with interrupt_before_commit(cue_table.path, 2), pytest.raises(Stopped):
        cue_table.fill([(*cue[:-1], "abandoned") for cue in CUES])
    assert cue_table.rows() == CUES[:25]
    cue_table.fill(CUES[3:30])
    assert cue_table.rows() == CUES[3:30]

    data_dir = Path(cue_table.path).parent
    streamed_rows = []
    stream_df = Feed().read(Catalog(cue_table.spark, str(data_dir)), "caption_cues")
    Feed().run(
        stream_df,
        str(data_dir / "stream"),
        lambda _, batch_df: streamed_rows.extend(collect_sorted_rows(batch_df)),
    )
    assert streamed_rows == CUES[3:30]


def test_deduplicates_by_key_and_detects_microsecond_changes(strained, output):
    def write_and_read(*minutes):
        table = BucketedTable(
            strained, output, TABLES["url_requests"], ["request_id"], 2
        )
        requests = [(None, "url", at(0), at(minute)) for minute in minutes]
        table.fill(make_df(strained, requests, table.schema), [])
        return [row[-1] for row in collect_sorted_rows(table.read())]

    assert write_and_read(0) == [at(0)]
    assert write_and_read(1 / 60e6) == [at(0) + timedelta(microseconds=1)]
    assert write_and_read(1 / 60e6, 5) in ([at(1 / 60e6)], [at(5)])


def test_jobs_on_refreshed_catalog_use_latest_crawls_and_fetches(spark, land, output):
    tables = make_all_outcome_tables()
    crawls = [crawl(1, "P", 0, ["spoken", "new", "caption"]), crawl(2, "P", 1, [], "")]
    fetches = [
        make_fetch_row(1, "spoken", 1, title="now"),
        make_fetch_row(2, "spoken", 0),
        make_fetch_row(3, "new", 0),
    ]
    data_dir = land(**tables, collection_crawls=crawls, video_fetches=fetches)
    bucket_catalog(spark, data_dir, n_buckets=2, output=output)
    assert collect_sorted_rows(refresh_catalog(spark, data_dir, output=output)) == [
        ("collection_items", "deleted", 9, 1),
        ("collection_items", "updated", 3, 1),
        ("videos", "inserted", 1, 1),
        ("videos", "updated", 1, 1),
    ]

    tables["collection_items"][:-1] = make_playlist_rows(
        "P", ["spoken", "new", "caption"]
    )
    tables["videos"].remove(video("spoken"))
    tables["videos"] += [video("spoken", title="now"), video("new")]
    for job_name in ("video_report", "collection_totals"):
        assert collect_sorted_rows(
            find_jobs()[job_name](spark, output)
        ) == get_sql_rows(job_name, land(**tables))


def test_each_micro_batch_reads_latest_table_version(spark, land, tmp_path, output):
    initial_dir = land(
        collection_items=make_playlist_rows("P", "a"), videos=[video("a", title="old")]
    )
    updated_dir = land(
        videos=[video("a", title="old")],
        video_fetches=[make_fetch_row(1, "a", 0, title="new")],
    )
    bucket_catalog(spark, initial_dir, tables=["videos"], n_buckets=2, output=output)
    for request_id in range(2):
        write_inbox_file(
            tmp_path / "inbox",
            "url_requests",
            [(request_id, playlist_url("P"), at(0), at(0))],
        )
    original_add_portion = ReportStore.add_portion

    def add_and_refresh(store, batch_id, routed_df):
        original_add_portion(store, batch_id, routed_df)
        refresh_catalog(spark, updated_dir, tables=["videos"], output=output)

    with mock.patch.object(ReportStore, "add_portion", add_and_refresh):
        feed = Feed(str(tmp_path / "inbox"), files_per_batch=1)
        report_df = stream_video_report(spark, output, feed=feed)
    assert collect_sorted_rows(report_df.select("Title")) == [("new",), ("old",)]
    with pytest.raises(ValueError, match="no table clips"):
        refresh_catalog(spark, updated_dir, tables=["clips"], output=output)


def test_rebucketing_drops_superseded_rows(spark, land, tmp_path, output):
    def count_stored_rows(data_dir):
        files = Path(data_dir, "caption_cues.parquet").glob("part-*")
        return sum(pq.read_metadata(file).num_rows for file in files)

    for cues in (CUES, CUES[1:]):
        options = {"tables": ["caption_cues"], "n_buckets": 2, "output": output}
        bucket_catalog(spark, land(caption_cues=cues), **options)
    compacted_dir = str(tmp_path / "compact")
    bucket_catalog(spark, output, n_buckets=3, output=compacted_dir)
    assert (
        collect_sorted_rows(Catalog(spark, compacted_dir)["caption_cues"]) == CUES[1:]
    )
    assert count_stored_rows(compacted_dir) == len(CUES[1:]) < count_stored_rows(output)
