import uuid
from ast import literal_eval
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from reelbook.operators.harvesting import Harvester
from reelbook.plans.catalog.harvest import failed_calls, harvest_collections
from reelbook.plans.reports.from_sources import url_to_report
from reelbook.plans.reports.report import video_report
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_FIELDS
from reelbook.workers.site_client import Connection
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.stopping import Stopped, interrupt_before_commit
from tests.tables import (
    AUDIO_PAYLOADS,
    at,
    make_all_outcome_tables,
    make_df,
    make_playlist_rows,
    playlist_url,
    video,
)


def make_recording_client(tables, call_log_dir):
    """Return a fake site client class that serves `tables` and logs each call to its own file."""

    class Client:
        def _rows(self, table, *key):
            (call_log_dir / uuid.uuid4().hex).write_text(repr((table, *key)))
            return [row for row in tables[table] if row[: len(key)] == key]

        def _sound_row(self, table, *key):
            row = next(iter(self._rows(table, *key)), ["does not exist"])
            if isinstance(row[-1], str):
                raise LookupError(row[-1])
            return row

        def entries(self, *collection):
            yield from (
                {"video_id": row[3]}
                for row in self._rows("collection_items", *collection)
            )
            if collection[1] == "cut":
                yield {"video_id": "unlisted"}
                raise ConnectionError("lost on page 2")

        def video(self, video_id):
            return [dict(zip(VIDEO_FIELDS, self._sound_row("videos", video_id)))]

        def languages(self, video_id):
            yield from (
                {"lang_code": row[1]} for row in self._rows("caption_tracks", video_id)
            )
            if video_id.endswith("_languages"):
                raise LookupError("list broke off")

        def caption(self, *track):
            return [{"srt": self._sound_row("caption_tracks", *track)[2]}]

        def streams(self, video_id):
            rows = self._rows("media_streams", video_id)
            yield from ({"audio_only": row[2], "size_bytes": row[3]} for row in rows)
            if video_id.endswith("_streams"):
                raise LookupError("list broke off")

        def audio(self, *stream):
            return [{"content": self._sound_row("audio", *stream)[2]}]

    return Client


def test_harvested_tables_produce_same_report(spark, land, tmp_path_factory, output):
    tables = make_all_outcome_tables()
    tables["url_requests"].append((99, playlist_url("cut"), at(0), at(0)))
    data_dir = land(**tables)
    call_log_dir = tmp_path_factory.mktemp("calls")
    client = make_recording_client(tables, call_log_dir)
    log_df = harvest_collections(
        spark, data_dir, open_client=client, output=output, connections=2
    )

    harvested_dir = land(url_requests=tables["url_requests"])
    for table in tables.keys() - {"url_requests"}:
        harvested_df = Catalog(spark, output)[table]
        harvested_df.write.mode("overwrite").parquet(f"{harvested_dir}/{table}.parquet")
    assert get_sql_rows("video_report", harvested_dir) == get_sql_rows(
        "video_report", data_dir
    )

    assert collect_sorted_rows(log_df.dropna()) == [
        ("audio", "lost 1", 0, "does not exist"),
        ("caption", "broken en", 0, "timed out"),
        ("entries", "Playlist cut", 1, "lost on page 2"),
        ("video", "absent", 0, "does not exist"),
        ("video", "private", 0, "is private"),
    ]
    downloads = {
        row.subject.split()[0] for row in log_df.where("step = 'audio'").collect()
    }
    assert downloads == {"empty", "spoken", "silent", "lost", "garbled", "no_views"}
    calls = [path.read_text() for path in call_log_dir.iterdir()]
    assert len(calls) == len(set(calls)) == log_df.count()


def test_resumed_harvest_skips_committed_calls(
    spark, empty_dir, tmp_path_factory, output
):
    video_ids = [f"v{n}" for n in range(20)]
    call_log_dir = tmp_path_factory.mktemp("calls")
    tables = make_all_outcome_tables() | {
        "collection_items": make_playlist_rows("P", video_ids)
    }
    client = make_recording_client(
        tables | {"videos": list(map(video, video_ids))}, call_log_dir
    )
    options = {"open_client": client, "urls": [playlist_url("P")], "output": output}
    run_harvest = partial(
        harvest_collections, spark, empty_dir, connections=2, **options
    )
    with interrupt_before_commit(f"{output}/videos.parquet", 1), pytest.raises(Stopped):
        run_harvest(calls_per_commit=7)
    n_uncommitted = spark.read.parquet(f"{output}/videos.parquet/commit=1").count()

    log_df = run_harvest()
    assert collect_sorted_rows(Catalog(spark, output)["videos"]) == sorted(
        map(video, video_ids)
    )
    assert (
        len(list(call_log_dir.iterdir())) - n_uncommitted
        == log_df.count()
        == 1 + 3 * len(video_ids)
    )
    assert 0 < n_uncommitted < len(video_ids)


def test_url_to_report_handles_all_failure_types(
    spark, model, tmp_path_factory, output, capsys
):
    tables = make_all_outcome_tables()
    call_log_dir = tmp_path_factory.mktemp("calls")
    failing_ids = ["no_languages", "cut_languages", "no_streams", "cut_streams"]
    listed_ids = [row[3] for row in tables["collection_items"][:-1]]
    tables["collection_items"] = make_playlist_rows(
        "P", [*listed_ids, None, *failing_ids, "mistyped", "spoken"]
    )
    tables["videos"] += [*map(video, failing_ids), video("mistyped", length_s="n/a")]
    tables["caption_tracks"].append(("cut_languages", "vi", "listed in time", None))
    tables["media_streams"].append(("cut_streams", 0, True, 1))
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    client = make_recording_client(tables, call_log_dir)
    run_report = partial(
        url_to_report, spark, landing_dir, open_client=client, load_model=model.load
    )

    assert run_report(url="vid.example/spoken", output=output).isEmpty()
    assert not Path(output).exists()
    report_df = run_report(url=playlist_url("P"), output=output, connections=2)
    assert collect_sorted_rows(
        report_df.select("item_no", "outcome", "Summary").dropna()
    ) == [
        (0, "vi", "xin chào..."),
        (2, "speech", "<empty> aloud..."),
        (3, "speech", "<spoken> aloud..."),
        (4, "speech", "..."),
        (18, "speech", "<spoken> aloud..."),
    ]
    errors_df = spark.read.parquet(f"{output}_errors")
    assert collect_sorted_rows(
        errors_df.selectExpr("item_no", "reason", "coalesce(message, model_error)")
    ) == [
        (1, "caption_failed", "timed out"),
        (5, "no_audio_stream", None),
        (6, "download_failed", "does not exist"),
        (7, "model_failed", "invalid byte at 0"),
        (8, "fetch_failed", "is private"),
        (9, "no_length", None),
        (10, "no_views", None),
        (11, "fetch_failed", "does not exist"),
        (13, "caption_failed", "list broke off"),
        (14, "caption_failed", "list broke off"),
        (15, "download_failed", "list broke off"),
        (16, "download_failed", "list broke off"),
        (17, "fetch_failed", "length_s is no int64"),
    ]
    (part_file,) = Path(output).glob("part-*")
    assert (
        len(part_file.read_text(encoding="utf-8").splitlines())
        == 1 + report_df.count()
        == 14
    )
    assert "xin chào..." in capsys.readouterr().out
    assert model.heard == AUDIO_PAYLOADS
    calls = [path.read_text() for path in call_log_dir.iterdir()]
    assert len(calls) == len(set(calls))
    unneeded_calls = [
        ("caption_tracks", "caption", "a.en"),
        ("media_streams", "no_languages"),
    ]
    assert not set(map(repr, unneeded_calls)) & set(calls)


def make_flaky_client(client, failing_calls):
    """Wrap `client` so that each call in `failing_calls` times out after its first record."""

    class FlakyClient:
        def __getattr__(self, step):
            def call(*key):
                for record in getattr(client(), step)(*key):
                    yield record
                    if (step, " ".join(map(str, key))) in failing_calls:
                        raise TimeoutError("timed out")

            return call

    return FlakyClient


def test_rerun_retries_transient_failures_and_skips_completed_calls(
    spark, land, tmp_path_factory, output
):
    tables = make_all_outcome_tables()
    data_dir = land(**tables)
    catalog = Catalog(spark, output)
    urls = Catalog(spark, data_dir).read_seeds()

    def run_harvest(failing_calls, **options):
        call_log_dir = tmp_path_factory.mktemp("calls")
        options |= {
            "open_client": make_flaky_client(
                make_recording_client(tables, call_log_dir), failing_calls
            ),
            "connections": 1,
        }
        harvest_collections(spark, data_dir, output=output, pause_s=0, **options)
        return {literal_eval(path.read_text()) for path in call_log_dir.iterdir()}

    def get_retry_statuses(**options):
        failed_df = failed_calls(spark, output, **options).where("status != 'final'")
        return {row[:2]: row[2:4] for row in collect_sorted_rows(failed_df)}

    failing_calls = [
        ("entries", "Channel @c"),
        ("video", "spoken"),
        ("languages", "empty"),
        ("caption", "caption vi"),
        ("streams", "silent"),
        ("audio", "garbled 1"),
    ]
    first_calls = run_harvest(failing_calls)
    assert get_retry_statuses() == dict.fromkeys(failing_calls, ("open", 1))
    timed_out = [
        collect_sorted_rows(
            catalog[table].where("fetch_error = 'timed out'").select("video_id")
        )
        for table in ("videos", "caption_tracks")
    ]
    assert timed_out == [[("spoken",)], [("broken",), ("caption",), ("empty",)]]
    assert collect_sorted_rows(catalog["media_streams"].where("stream_no < 0")) == [
        ("silent", -1, True, None)
    ]

    assert len(run_harvest(failing_calls[:1], max_attempts=2) & first_calls) == len(
        failing_calls
    )
    expected = dict.fromkeys(failing_calls, ("recovered", 2)) | {
        failing_calls[0]: ("given_up", 2)
    }
    assert get_retry_statuses(max_attempts=2) == expected
    assert run_harvest([], max_attempts=2) == set()
    assert run_harvest([], max_attempts=3) == {("collection_items", "Channel", "@c")}
    assert collect_sorted_rows(video_report(spark, output, urls=urls)) == get_sql_rows(
        "video_report", data_dir
    )


def test_attempt_history_is_not_reread_per_commit(spark, tmp_path):
    class Client:
        def video(self, video_id):
            raise TimeoutError

    def count_history_reads(calls_per_commit):
        catalog = Catalog(spark, str(tmp_path / str(calls_per_commit)))
        harvester = Harvester(
            catalog, Connection(Client, pause_s=0), 1, calls_per_commit
        )
        call_log = harvester.calls
        with mock.patch.object(
            call_log, "last_attempts", wraps=call_log.last_attempts
        ) as read_spy:
            harvester.land_videos(make_df(spark, "abcdef", "video_id string"))
        attempts_df = call_log.attempts("video").read().select("video_id", "attempt_no")
        assert collect_sorted_rows(attempts_df) == [
            (video_id, 1) for video_id in "abcdef"
        ]
        return read_spy.call_count

    assert count_history_reads(calls_per_commit=2) == count_history_reads(
        calls_per_commit=6
    )


def test_retries_only_transient_failures():
    failures = {
        "flaky": [TimeoutError(), ConnectionError()],
        "down": [TimeoutError()] * 4,
        "private": [PermissionError("private")],
    }

    class Client:
        def video(self, video_id):
            if failures[video_id]:
                raise failures[video_id].pop()
            return [{"title": "read"}]

    schema = pa.schema(dict.fromkeys(["video_id", "title", "fetch_error"], pa.string()))
    keys = pa.record_batch({"video_id": list(failures)})
    responses = Connection(Client, attempts=3, pause_s=0).call("video", schema, [keys])
    assert collect_sorted_rows(pa.Table.from_batches(responses)) == [
        ("down", None, "TimeoutError"),
        ("flaky", "read", None),
        ("private", None, "private"),
    ]
    assert len(failures["down"]) == 1
