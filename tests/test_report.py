from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelbook.plans.reports.from_sources import report_from_audio_files
from reelbook.plans.reports.report import single_url_report, video_info, video_report
from reelbook.plans.reports.totals import top_videos_digest
from reelbook.plans.steps.summary_steps import preview
from reelbook.plans.transcripts.summaries import summarize_video_urls, summarize_videos
from reelbook.workspace import new_scratch_path, scratch_scope
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.tables import (
    AUDIO_PAYLOADS,
    SITE,
    make_all_outcome_tables,
    make_playlist_rows,
    playlist_url,
    video,
)


@pytest.fixture
def data_dir(land):
    return land(**make_all_outcome_tables())


def test_every_entry_appears_in_report_or_errors(spark, data_dir, model, output):
    report = video_report(spark, data_dir, load_model=model.load, output=output)
    assert collect_sorted_rows(
        report.where("request_id = 1").select("item_no", "URL", "Summary")
    ) == [
        (0, "watch/caption", "xin chào..."),
        (1, "watch/broken", None),
        (2, "watch/empty", "<empty> aloud..."),
        (3, "watch/spoken", "<spoken> aloud..."),
        (4, "watch/silent", "..."),
        (5, "watch/mute", None),
        (6, "watch/lost", None),
        (7, "watch/garbled", None),
    ]
    errors = spark.read.parquet(f"{output}_errors").where("request_id != 2")
    assert collect_sorted_rows(errors.select("item_no", "model_error").dropna()) == [
        (7, "invalid byte at 0")
    ]
    assert collect_sorted_rows(errors.drop("model_error")) == [
        (1, 1, "summary", "watch/broken", "caption_failed", "timed out"),
        (1, 5, "summary", "watch/mute", "no_audio_stream", None),
        (1, 6, "summary", "watch/lost", "download_failed", None),
        (1, 7, "summary", "watch/garbled", "model_failed", None),
        (1, 8, "metadata", "watch/private", "fetch_failed", "is private"),
        (1, 9, "metadata", "watch/no_length", "no_length", None),
        (1, 10, "metadata", "watch/no_views", "no_views", None),
        (1, 11, "metadata", "unknown", "not_found", None),
        (4, None, "collection", playlist_url("gone"), "not_found", None),
        (5, None, "collection", f"{SITE}/@c/playlists", "no_key", None),
    ]
    assert collect_sorted_rows(
        spark.read.csv(output, report.schema, header=True)
    ) == collect_sorted_rows(report)
    assert model.heard == AUDIO_PAYLOADS


def test_report_overwrites_csv_and_prints_untruncated_preview(
    strained, land, output, capsys
):
    long_title = "a title much longer than a truncated cell"
    videos = [
        video("a", 'say "hi", all', " đêm "),
        video("b", "", None),
        video("c", long_title),
    ]
    data_dir = land(
        videos=videos, collection_items=make_playlist_rows("P", "ab" + "c" * 23)
    )
    Path(output).mkdir()
    Path(output, "part-earlier.csv").write_text("an earlier report")
    single_url_report(strained, data_dir, url=playlist_url("P"), output=output)

    (part_file,) = Path(output).glob("part-*")
    assert part_file.read_text(encoding="utf-8").splitlines() == [
        "Title,URL,Duration,Author,Views,Source_Type,Summary",
        '"say \\"hi\\", all",watch/a,1m 1s,đêm,1.000,Playlist,',
        '"",watch/b,1m 1s,,1.000,Playlist,',
        *[f"{long_title},watch/c,1m 1s,a,1.000,Playlist,"] * 23,
    ]
    assert capsys.readouterr().out.count(long_title) == 18


def test_unsupported_url_writes_no_output(spark, data_dir, tmp_path):
    report = single_url_report(
        spark, data_dir, url="vid.example/spoken", output=f"{tmp_path}/out"
    )
    assert report.isEmpty()
    assert (
        report.dtypes
        == single_url_report(spark, data_dir, url=playlist_url("gone")).dtypes
    )
    assert not list(tmp_path.iterdir())


def test_invalid_videos_are_written_to_dropped_table(spark, data_dir, output):
    video_info(spark, data_dir, output=output)
    assert collect_sorted_rows(spark.read.parquet(f"{output}_dropped")) == [
        ("no_length", "watch/no_length", "no_length", None),
        ("no_views", "watch/no_views", "no_views", None),
        ("private", "watch/private", "fetch_failed", "is private"),
    ]


def test_failed_summaries_are_written_to_errors_table(spark, data_dir, output):
    with scratch_scope(spark):
        summarize_videos(spark, data_dir, output=output)
        assert not list(Path(urlparse(new_scratch_path(spark)).path).parent.iterdir())
    assert collect_sorted_rows(spark.read.parquet(f"{output}_errors")) == [
        ("broken", "caption_failed", "timed out", None, None),
        ("garbled", "model_failed", None, "invalid byte at 0", 1),
        ("lost", "download_failed", None, None, None),
        ("mute", "no_audio_stream", None, None, None),
        ("no_length", "no_audio_stream", None, None, None),
    ]


def test_only_linked_videos_are_transcribed(spark, data_dir, model):
    urls = [
        "vid.example/spoken",
        f"{SITE}/watch?v=spoken",
        "vid.example/private",
        "vid.example/x",
    ]
    assert collect_sorted_rows(
        summarize_video_urls(spark, data_dir, urls=urls, load_model=model.load)
    ) == [
        (0, "spoken", "ok", "t", "<spoken> aloud..."),
        (1, "spoken", "ok", "t", "<spoken> aloud..."),
        (2, "private", "fetch_failed", None, None),
        (3, None, "not_found", None, None),
    ]
    assert model.heard == [b"<spoken>\0\0aloud"]


def test_only_digest_videos_are_transcribed(spark, data_dir, model):
    digest = top_videos_digest(spark, data_dir, load_model=model.load, top=1)
    assert [row[3] for row in collect_sorted_rows(digest)] == ["spoken", "caption"]
    assert model.heard == [b"<spoken>\0\0aloud"]


def test_only_previewed_videos_are_transcribed(spark, land, model):
    entries = make_playlist_rows("P", ["private", "spoken", *["caption"] * 19, "empty"])
    data_dir = land(**make_all_outcome_tables() | {"collection_items": entries})
    assert preview(spark, data_dir, load_model=model.load).count() == 20
    assert model.heard == [b"<spoken>\0\0aloud"]


def test_report_from_audio_files_end_to_end(
    spark, land, data_dir, model, tmp_path, output
):
    tables = make_all_outcome_tables()
    audio_subdir = tmp_path / "audio files" / "day 1"
    audio_subdir.mkdir(parents=True)
    audio = tables.pop("audio")
    for video_id, stream_no, content in [*audio, ("lost", 1, b"")]:
        (audio_subdir / f"stream{stream_no}.{video_id}.m4a").write_bytes(content)
    options = {
        "audio_dir": str(audio_subdir.parent),
        "audio_table": f"{tmp_path}/all",
        "output": output,
    }
    report = report_from_audio_files(
        spark, land(**tables), load_model=model.load, **options
    )

    csv_df = spark.read.csv(
        output, report.select(report.columns[:9]).schema, header=True
    )
    assert collect_sorted_rows(csv_df) == get_sql_rows("video_report", data_dir)
    assert collect_sorted_rows(spark.read.parquet(options["audio_table"])) == sorted(
        audio
    )
    assert [row[9:] for row in collect_sorted_rows(report.where("request_id = 1"))] == [
        ("vi", None, None),
        ("caption_failed", None, "timed out"),
        ("speech", 14, None),
        ("speech", 15, None),
        ("speech", 2, None),
        ("no_audio_stream", None, None),
        ("download_failed", None, None),
        ("model_failed", 1, "invalid byte at 0"),
    ]
    assert model.heard == AUDIO_PAYLOADS
