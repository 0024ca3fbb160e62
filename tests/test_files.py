"""File I/O tests for text lines, directory trees, subtitles and single-file CSV exports."""

import hashlib
import json
from pathlib import Path
from unittest import mock
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader

from reelbook.cli import main
from reelbook.files import HadoopFileSystem
from reelbook.plans.captions.tracks import export_subtitle_files
from reelbook.plans.reports.listing import listing_from_files
from reelbook.sources import csv_exports, subtitle_files
from reelbook.sources.audio_files import read_audio_files
from reelbook.sources.file_listing import list_files
from reelbook.sources.text_files import read_lines
from reelbook.workers import file_parts
from tests.comparing import get_formatted_plan, collect_sorted_rows, get_sql_rows
from tests.tables import (
    SITE,
    make_all_outcome_tables,
    make_df,
    make_playlist_rows,
    playlist_url,
)


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_numbers_lines_across_file_splits_in_filename_order(spark, tmp_path):
    lines = [f"line {n} é" * (n % 3) for n in range(60)]
    contents = {
        "a b": "\n".join(lines[:50]),
        "a!": "",
        "a+": "\r\n".join([*lines[50:], ""]),
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines_df = read_lines(session, write_files(tmp_path, contents))
    assert collect_sorted_rows(lines_df) == list(enumerate(lines, 1))


def test_listing_from_files_tracks_source_line_numbers(
    strained, land, tmp_path, output
):
    def make_record(video_id, **fields):
        return json.dumps(
            {"video_id": video_id, "watch_url": f"watch/{video_id}", **fields}
        )

    # The records on lines 3, 4 and 6 are intentionally invalid.
    first_records = [
        make_record("a", title="old"),
        make_record("b"),
        '{"video_id": "c"',
        "",
    ]
    second_records = [
        make_record("a", title="new"),
        make_record("a", length_s="1"),
        make_record("b", fetch_error=""),
    ]
    records = {
        "1.jsonl": "\n".join([*first_records, ""]),
        "2.jsonl": "\n".join(second_records),
    }
    urls = {"urls.txt": f"{playlist_url('P')}\n\n{SITE}/watch?v=a\n{playlist_url('P')}"}
    data_dir = land(collection_items=make_playlist_rows("P", "baca"))
    for _ in range(2):
        listings_df = listing_from_files(
            strained,
            data_dir,
            url_files=write_files(tmp_path / "urls", urls),
            record_files=write_files(tmp_path / "records", records),
            output=output,
        )

    positions = [(line, *entry) for line in (1, 4) for entry in [(1, 0), (3, 1)]]
    assert collect_sorted_rows(listings_df) == [
        (*position, "new", "watch/a", None, None, 5) for position in positions
    ]
    assert strained.read.csv(output, header=True).count() == len(positions)

    def read_side_output(name, *columns):
        return collect_sorted_rows(
            strained.read.parquet(f"{output}_{name}").select(*columns)
        )

    assert read_side_output("quarantine", "record_line", "payload", "status") == [
        (3, first_records[2], "malformed"),
        (4, "", "malformed"),
        (6, second_records[1], "bad_type"),
    ]
    assert read_side_output("unrouted", "url_line") == [(2,), (3,)]
    errors = read_side_output("errors", "item_no", "record_line", "reason")
    assert errors == [(0, 7, "fetch_failed"), (2, None, "not_found")]


def test_url_files_option_reads_urls_from_file(spark, land, tmp_path, output):
    write_files(tmp_path, {"urls.txt": f"no link\n{SITE}/@c\n"})
    options = ["--url-files", str(tmp_path / "urls.txt"), "--output", output]
    main(["expand_collections", land(**make_all_outcome_tables()), *options])
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (2, 0, "Channel", "@c", "spoken")
    ]


def test_recursive_file_listing_runs_on_executors(spark, tmp_path):
    expected_files = {
        "stream0.a.m4a": "x",
        "_b/ü %41/stream1._b.m4a": "yy",
        "c/d/e/notes": "",
    }
    ignored_files = {"c/.stream0.c.m4a": "z", "_temporary/0/stream0.d.m4a": "z"}
    input_dir = write_files(tmp_path / "a folder", expected_files | ignored_files)
    with (
        mock.patch.object(HadoopFileSystem, "names", side_effect=AssertionError),
        mock.patch.object(DataFrameReader, "load", side_effect=AssertionError),
    ):
        listing_df = list_files(spark, input_dir)
        audio_df = read_audio_files(spark, input_dir)
    assert collect_sorted_rows(listing_df) == sorted(
        (name, len(content)) for name, content in expected_files.items()
    )
    assert collect_sorted_rows(audio_df) == [("_b", 1, b"yy"), ("a", 0, b"x")]
    assert not any("m4a" in file for file in audio_df.inputFiles())
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{input_dir}/absent")


def read_exported_subtitles(export_dir):
    def parse_track_key(path):
        return tuple(map(unquote_plus, path.name.split(".")[1:3]))

    return {
        parse_track_key(path): path.read_bytes().decode()
        for path in Path(export_dir).rglob("*.srt")
    }


def test_long_track_is_written_in_parts_without_collect_aggregation(
    strained, land, output
):
    cues = [
        ("_live", "a.en", 7 * n, n, n + 1, f"línea {n}\n" * (n % 3))
        for n in range(3000)
    ]
    data_dir = land(
        caption_tracks=[("_live", "a.en", None, None)], caption_cues=cues[::-1] + cues
    )
    with mock.patch.object(
        subtitle_files, "keep", wraps=subtitle_files.keep
    ) as mock_keep:
        part_rows = []
        mock_keep.side_effect = (
            lambda parts_df: part_rows.extend(parts_df.collect()) or mock.DEFAULT
        )
        manifest_df = export_subtitle_files(strained, data_dir, output=output)

    ((*_, text),) = get_sql_rows("render_srt", data_dir)
    content = text.encode()
    assert read_exported_subtitles(output) == {("_live", "a.en"): text}
    digest = hashlib.sha256(content).hexdigest()
    assert collect_sorted_rows(manifest_df) == [
        ("_live", "a.en", "written", len(content), digest)
    ]
    assert len(part_rows) == 3 and all(
        part.n_bytes < len(content) / 2 for part in part_rows
    )
    assert "collect_" not in get_formatted_plan(mock_keep.call_args.args[0])


def test_subtitle_export_overwrites_only_previous_exports(
    spark, land, tmp_path, output
):
    texts = {
        ("ab", "en"): "\ufeffno SubRip\r\n",
        ("AB", "en"): " ",
        ("-a/.b", "en-US"): "é",
    }
    tracks = [(*track, text, None) for track, text in texts.items()]
    tracks += [
        ("failed", "en", "text", ""),
        ("blank", "en", "", None),
        ("bare", "en", None, None),
    ]
    cues = [
        (video_id, "en", 0, 0, 0, "ignored")
        for video_id in ("ab", "blank", "trackless")
    ]
    export_subtitle_files(
        spark, land(caption_tracks=tracks, caption_cues=cues), output=output
    )
    assert read_exported_subtitles(output) == texts
    manifest_by_video = {
        row.video_id: row for row in spark.read.parquet(output).collect()
    }
    assert Path(output, manifest_by_video["AB"].file).read_text() == " "
    assert [
        manifest_by_video[video_id][2:] for video_id in ("failed", "blank", "bare")
    ] == [(status, None, None, None) for status in ("caption_failed", "empty", "empty")]

    updated_dir = land(caption_tracks=[("ab", "en", "changed", None)])
    assert export_subtitle_files(spark, updated_dir, output=output).count() == 1
    assert read_exported_subtitles(output) == {("ab", "en"): "changed"}
    assert list(tmp_path.iterdir()) == [Path(output)]
    Path(output, "notes.txt").touch()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_subtitle_files(spark, updated_dir, output=output)


def test_publish_files_is_idempotent(tmp_path):
    path_args = tmp_path.as_uri(), "staging"
    write_files(tmp_path / "staging", {"1": "one", "2": "two", "3": "three"})
    parts = [[{"part": f"staging/{name}"} for name in names] for names in ("1", "23")]
    batch = pa.record_batch({"file": ["a", "b"], "parts": parts})
    for _ in range(2):
        list(file_parts.publish_files(*path_args, "out", b"|", batch.schema, [batch]))
        assert [(tmp_path / "out" / name).read_text() for name in "ab"] == [
            "one",
            "two|three",
        ]


@pytest.mark.parametrize("kind", ["listing", "report"])
def test_concatenated_csv_parts_match_single_writer_output(
    spark, strained, tmp_path, kind
):
    titles = [None, "", " outer ", 'a "quote", a \\', "two\nlines", "é😀"]
    rows = [(n, n, *[titles[n % len(titles)]] * 7) for n in reversed(range(200))]
    columns = ", ".join(f"{name} string" for name in csv_exports.REPORT_COLUMNS)
    schema = f"row_index long, item_no long, {columns}"
    target = tmp_path / "export"
    sorted_df = make_df(spark, rows, schema).coalesce(1).sortWithinPartitions("item_no")
    if kind == "listing":
        column_names = csv_exports.LISTING_COLUMNS
        write_csv = csv_exports.write_listing_file
        writer = (
            sorted_df.select("row_index", *column_names).toDF("", *column_names).write
        )
        writer = writer.options(**csv_exports.LISTING_DIALECT)
    else:
        write_csv = csv_exports.write_report_file
        writer = sorted_df.drop("row_index", "item_no").write.options(
            **csv_exports.REPORT_DIALECT
        )
        csv_exports.write_report_csv(spark.range(0, 9, 1, 3), str(target), ["id"])
    writer.csv(str(tmp_path / "plain"))
    (expected_file,) = (tmp_path / "plain").glob("part-*")

    for session, n_merges in [(spark, 0), (strained, 1)]:
        with mock.patch.object(
            csv_exports, "partial", wraps=csv_exports.partial
        ) as mock_partial:
            write_csv(make_df(session, rows, schema), str(target))
        (file,) = target.glob("part-*") if kind == "report" else [target]
        assert (file.read_bytes(), mock_partial.call_count) == (
            expected_file.read_bytes(),
            n_merges,
        )
    write_csv(make_df(strained, rows[:9], schema), str(target))
    assert (
        spark.read.text(str(target)).count() == len(file.read_bytes().splitlines()) < 30
    )
