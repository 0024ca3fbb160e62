"""Test streaming jobs, restarting them for each input file to also cover checkpoint recovery."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from reelbook.operators.reports import ERRORS_SCHEMA
from reelbook.sources.stored_tables import AppendTable
from reelbook.streaming import readings, requests, summaries
from reelbook.streaming.feed import Feed
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.stopping import interrupt_before_commit
from tests.tables import (
    AUDIO_PAYLOADS,
    at,
    crawl,
    write_inbox_file,
    make_all_outcome_tables,
    make_fetch_row,
    playlist_url,
    video,
)


class StreamHarness:
    """Runs a streaming job against a dedicated input directory."""

    def __init__(self, job, table, spark, data_dir, tmp_path, **options):
        self._table = table
        self._inbox = tmp_path / "inbox"
        self.output = tmp_path / "out"
        options.update(feed=Feed(str(self._inbox)), output=str(self.output))
        self.start = lambda: collect_sorted_rows(job(spark, data_dir, **options))

    def take(self, rows):
        """Write rows to the inbox, process all available input and return the result."""
        write_inbox_file(self._inbox, self._table, rows)
        return self.start()

    def take_with_stop(self, rows, batch, table=""):
        """Like `take`, but interrupt the job between writing and committing the batch, then restart."""
        interrupt = interrupt_before_commit(f"{self.output}{table}", batch)
        with interrupt, pytest.raises(StreamingQueryException, match="Stopped"):
            self.take(rows)
        return self.start()

    def repeat(self, batch):
        """Replay a batch as if the job failed between the sink commit and Spark's checkpoint commit."""
        for commit_file in self.output.glob(f"_progress/commits/*{batch}*"):
            commit_file.unlink()
        return self.start()


def request(request_id, minute, landed=None, url=playlist_url("P")):
    return request_id, url, at(minute), at(minute if landed is None else landed)


def test_report_requests_are_processed_exactly_once(spark, land, model, tmp_path):
    tables = make_all_outcome_tables()
    data_dir = land(**tables)
    request_rows = tables["url_requests"]
    job = requests.stream_video_report
    stream = StreamHarness(
        job, "url_requests", spark, data_dir, tmp_path, load_model=model.load
    )
    assert len(stream.take(request_rows[2:] * 2)) == 1
    report = stream.take_with_stop(request_rows[:4], batch=1, table="/report")

    assert report == get_sql_rows("video_report", data_dir)
    assert stream.repeat(batch=1) == report
    errors = AppendTable(spark, f"{stream.output}/errors", ERRORS_SCHEMA).read()
    assert collect_sorted_rows(errors.drop("model_error")) == get_sql_rows(
        "collect_errors", data_dir
    )
    assert (
        spark.read.parquet(f"{stream.output}/captions")
        .where("video_id = 'unlisted'")
        .isEmpty()
    )
    assert model.heard == AUDIO_PAYLOADS


def test_late_requests_are_counted_in_their_event_time_window(
    strained, empty_dir, tmp_path
):
    stream = StreamHarness(
        requests.stream_url_class_counts, "url_requests", strained, empty_dir, tmp_path
    )
    stream.take([request(1, 0, landed=60), request(2, 60), request(3, 9000, url=None)])
    stream.repeat(batch=0)
    assert stream.take_with_stop(
        [request(1, 0, landed=60), request(4, 59, landed=9999)], 1
    ) == [
        (at(0), "Playlist", 2, 1),
        (at(60), "Playlist", 1, 0),
        (at(9000), "no_url", 1, 0),
    ]


def test_late_request_merges_adjacent_bursts(strained, empty_dir, tmp_path):
    stream = StreamHarness(
        requests.stream_request_bursts, "url_requests", strained, empty_dir, tmp_path
    )
    initial_requests = [
        request(1, 0),
        request(2, 60),
        request(3, 90.01),
        request(4, 91),
        request(5, 120),
    ]
    assert (
        len(stream.take([*initial_requests, request(6, 0, url=playlist_url(""))])) == 3
    )
    bursts = stream.take_with_stop(
        [request(7, 30), request(8, 100), request(2, 60)], batch=1
    )
    assert bursts == [
        ("Playlist", "P", at(0), at(60), 3),
        ("Playlist", "P", at(90.01), at(120), 4),
    ]
    assert stream.repeat(batch=1) == bursts
    assert stream.take([request(9, 150)]) == [
        bursts[0],
        ("Playlist", "P", at(90.01), at(150), 5),
    ]
    rewritten_df = strained.read.parquet(f"{stream.output}/commit=2").select("first_at")
    assert set(collect_sorted_rows(rewritten_df)) == {(at(90.01),)}


def test_late_successful_fetch_corrects_consecutive_failure_count(
    spark, empty_dir, tmp_path
):
    stream = StreamHarness(
        readings.stream_video_status, "video_fetches", spark, empty_dir, tmp_path
    )
    failures = [
        make_fetch_row(n, "v", minute, fetch_error="")
        for n, minute in [(1, 10), (2, 20), (9, 20)]
    ]
    assert stream.take(failures * 2) == [("v", at(20), None, None, None, 3)]

    late_fetches = [
        make_fetch_row(5, "v", 20, title=None),
        make_fetch_row(6, "v", 0),
        *failures,
    ]
    status = stream.take_with_stop(late_fetches, batch=1)
    assert status == [("v", at(20), at(20), None, 1000, 1)]
    assert stream.repeat(batch=1) == status
    assert stream.take([make_fetch_row(7, "v", 30), failures[2]]) == [
        ("v", at(30), at(30), "t", 1000, 0)
    ]


def test_earlier_crawl_replaces_first_seen_record(spark, land, tmp_path):
    data_dir = land(videos=[video("known", fetch_error="private")])
    stream = StreamHarness(
        readings.stream_new_videos, "collection_crawls", spark, data_dir, tmp_path
    )
    stream.take(
        [crawl(5, "P", 10, ["a", "b", "b", None, "known"]), crawl(6, "P", 0, ["c"], "")]
    )
    second_batch = [
        crawl(4, "Q", 10, ["a"]),
        crawl(1, "Q", 11, ["b", "Known"]),
        crawl(2, "Q", 0, None),
    ]
    assert stream.take_with_stop(second_batch, batch=1) == [
        ("Known", at(11), 1, "Playlist", "Q"),
        ("a", at(10), 4, "Playlist", "Q"),
        ("b", at(10), 5, "Playlist", "P"),
    ]


def test_file_with_old_mtime_is_still_ingested(spark, empty_dir, tmp_path):
    stream = StreamHarness(
        readings.stream_new_videos, "collection_crawls", spark, empty_dir, tmp_path
    )
    stream.take([crawl(1, "P", 0, ["a"])])
    old_file = write_inbox_file(
        tmp_path / "inbox", "collection_crawls", [crawl(2, "P", 0, ["b"])]
    )
    os.utime(old_file, (1, 1))
    assert [row[0] for row in stream.start()] == ["a", "b"]


def test_stream_reads_landing_table_by_default(spark, land):
    data_dir = land(collection_crawls=[crawl(1, "P", 0, ["a"])])
    new_videos = readings.stream_new_videos(spark, data_dir)
    assert collect_sorted_rows(new_videos) == [("a", at(0), 1, "Playlist", "P")]


def test_late_cue_updates_summary(spark, empty_dir, tmp_path):
    stream = StreamHarness(
        summaries.stream_caption_summaries, "caption_cues", spark, empty_dir, tmp_path
    )
    cues = [("v", "en", n, 0, 100 - n, f"<i>w{n}</i>") for n in range(10, 50)]
    cues_without_words = [("v", "en", 0, 0, 0, "12"), ("v", "vi", 3, 0, 7, None)]
    stream.take(cues[5:] * 2 + cues_without_words)
    expected_lead = " ".join(["first words", *(f"w{n}" for n in range(10, 38))])
    assert stream.take_with_stop(
        [("v", "en", 1, 0, 0, "first\nwords"), *cues[:9]], batch=1
    ) == [
        ("v", "en", 49, 90, f"{expected_lead}..."),
        ("v", "vi", 3, 7, None),
    ]


def test_caption_tracks_are_merged_without_state_store(strained, empty_dir, tmp_path):
    job = summaries.stream_caption_summaries
    stream = StreamHarness(job, "caption_cues", strained, empty_dir, tmp_path)
    video_ids = [f"v{n:02}" for n in range(20)]
    cues = [
        (video_id, "en", n, 0, n, f"w{n} " * 12)
        for n in range(5)
        for video_id in video_ids
    ]
    stream.take(cues[20:])
    old_summary = " ".join(["w1"] * 12 + ["w2"] * 12 + ["w3"] * 6) + "..."
    new_summary = " ".join(["w0"] * 12 + ["w1"] * 12 + ["w2"] * 6) + "..."
    expected = [
        (video_id, "en", 4, 4, new_summary if video_id == "v00" else old_summary)
        for video_id in video_ids
    ]
    assert stream.take([cues[0], *cues[20:22]]) == expected == stream.repeat(batch=1)

    rewritten_df = strained.read.parquet(f"{stream.output}/commit=1")
    assert collect_sorted_rows(rewritten_df.select("opening.no")) == [
        ([0, 1, 2],),
        ([1, 2, 3],),
    ]
    assert not (stream.output / "_progress" / "state").exists()


def test_transcribes_only_queued_audio_and_skips_duplicates(
    spark, land, model, tmp_path
):
    tables = make_all_outcome_tables()
    job = summaries.stream_transcription
    stream = StreamHarness(
        job, "audio", spark, land(**tables), tmp_path, load_model=model.load
    )
    audio = [row for row in tables["audio"] if row[0] not in ("unlisted", "no_views")]
    stream.take(audio[:4] * 2)
    stream.repeat(batch=0)
    assert stream.take([*audio, ("lost", 1, None)]) == [
        ("empty", 1, "<empty> aloud...", None),
        ("garbled", 1, None, "model_failed"),
        ("lost", 1, None, "download_failed"),
        ("silent", 1, "...", None),
        ("spoken", 1, "<spoken> aloud...", None),
    ]
    assert model.heard == AUDIO_PAYLOADS
    assert model.n_tasks > 1
