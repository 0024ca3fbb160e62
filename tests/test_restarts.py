"""Test that stored results stay correct after interruptions, reruns and out-of-order input."""

from functools import partial
from pathlib import Path

import pytest

from reelbook.plans.catalog.updates import StoredEntries, StoredVideos, collection_sync
from reelbook.plans.reports.refresh import report_refresh, stored_report
from reelbook.plans.reports.resume import report_resume
from reelbook.sources.schemas import TABLES
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.stopping import Stopped, interrupt_before_commit
from tests.tables import (
    AUDIO_PAYLOADS,
    crawl,
    make_all_outcome_tables,
    make_fetch_row,
    make_df,
    make_playlist_rows,
    video,
)


def get_file_mtimes(output):
    return {path: path.stat().st_mtime_ns for path in Path(output).rglob("*")}


def test_report_resumes_after_repeated_interruptions(spark, land, model, output):
    data_dir = land(**make_all_outcome_tables())
    run_report = partial(
        report_resume, spark, data_dir, load_model=model.load, output=output
    )
    for table, commit_no in [("errors", 0), ("report", 1)]:
        with interrupt_before_commit(f"{output}/{table}", commit_no), pytest.raises(
            Stopped
        ):
            run_report(portions=2)
    assert list(Path(output, "report", "commit=1").glob("part-*"))
    first_commit_mtimes = get_file_mtimes(f"{output}/report/commit=0")

    expected = get_sql_rows("video_report", data_dir)
    assert collect_sorted_rows(run_report(portions=5)) == expected
    assert get_file_mtimes(f"{output}/report/commit=0") == first_commit_mtimes

    final_mtimes = get_file_mtimes(output)
    assert collect_sorted_rows(run_report(portions=2)) == expected
    assert get_file_mtimes(output) == final_mtimes
    assert model.heard == AUDIO_PAYLOADS


def test_refresh_stores_new_report_and_reuses_summaries(spark, land, model, output):
    data_dir = land(
        **make_all_outcome_tables(),
        collection_crawls=[
            crawl(1, "P", 0, ["caption", "spoken", *[None] * 20, "unlisted"])
        ],
        video_fetches=[make_fetch_row(1, "spoken", 0, title=None)],
    )
    changes = report_refresh(spark, data_dir, load_model=model.load, output=output)
    assert collect_sorted_rows(
        changes.select("collection_key", "item_no", "change")
    ) == [
        ("@c", 0, "updated"),
        ("P", 0, "unchanged"),
        ("P", 1, "updated"),
        *(("P", item_no, "deleted") for item_no in range(2, 8)),
        ("P", 22, "inserted"),
    ]
    current_rows = collect_sorted_rows(
        changes.where("change != 'deleted'").drop("change")
    )
    assert collect_sorted_rows(stored_report(spark, output).read()) == current_rows

    mtimes_after_refresh = get_file_mtimes(output)
    rerun_changes = report_refresh(
        spark, data_dir, load_model=model.load, output=output
    )
    assert [row.change for row in rerun_changes.collect()] == ["unchanged"] * len(
        current_rows
    )
    assert get_file_mtimes(output) == mtimes_after_refresh
    assert model.heard == sorted([*AUDIO_PAYLOADS, b"<unlisted>\0\0aloud"])


def test_late_duplicate_and_interrupted_fetches_do_not_overwrite_newer_rows(
    spark, output
):
    store = StoredVideos(spark, output)
    store.start_from(make_df(spark, [video("known"), video("idle")], TABLES["videos"]))
    first_batch = [
        make_fetch_row(5, "known", 10, title=None, fetch_error=""),
        make_fetch_row(6, "new", 10, title="first"),
    ]
    late_batch = [
        make_fetch_row(4, "known", 10),
        make_fetch_row(9, "known", 9),
        make_fetch_row(7, "new", 10, title="tie won"),
    ]

    def merge(fetches):
        store.merge(make_df(spark, fetches, TABLES["video_fetches"]))

    def read_state():
        return collect_sorted_rows(
            store.table.read().select("video_id", "title", "fetch_id", "change")
        )

    merge(first_batch)
    state_before_interrupt = read_state()
    with interrupt_before_commit(output, 2), pytest.raises(Stopped):
        merge(late_batch)
    assert read_state() == state_before_interrupt

    for fetches in (late_batch, first_batch):
        merge(fetches)
        assert read_state() == [
            ("idle", "t", None, "kept"),
            ("known", None, 5, "updated"),
            ("new", "tie won", 7, "inserted"),
        ]


def test_late_crawl_does_not_repopulate_emptied_collection(spark, output):
    store = StoredEntries(spark, output)
    items = make_playlist_rows("P", "ab") + make_playlist_rows("Q", "c")
    store.start_from(make_df(spark, items, TABLES["collection_items"]))
    for crawl_row in (crawl(1, "P", 10, []), crawl(2, "P", 5, ["a"])):
        store.merge(make_df(spark, [crawl_row], TABLES["collection_crawls"]))
    assert collect_sorted_rows(store.table.read()) == [("Playlist", "Q", 0, "c", None)]


def test_collection_sync_is_idempotent(spark, land, output):
    crawls = [
        crawl(1, "P", 0, [None, "b"]),
        crawl(2, "P", 1, ["c"], ""),
        crawl(3, "P", 2, None),
    ]
    data_dir = land(
        collection_items=make_playlist_rows("P", "a"), collection_crawls=crawls * 2
    )
    collection_sync(spark, data_dir, output=output)
    mtimes_after_sync = get_file_mtimes(output)
    entries = collection_sync(spark, data_dir, output=output)
    assert collect_sorted_rows(entries) == [("Playlist", "P", 1, "b", 1)]
    assert get_file_mtimes(output) == mtimes_after_sync
    assert (
        collect_sorted_rows(StoredEntries(spark, output).unusable.read()) == crawls[1:]
    )
