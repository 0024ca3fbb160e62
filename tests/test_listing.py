import csv
from pathlib import Path

import pytest

from reelbook.operators.routing import get_entries_for_url
from reelbook.plans.reports.listing import list_videos, single_url_listing
from reelbook.sources.catalog import Catalog
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.tables import (
    SITE,
    make_all_outcome_tables,
    make_playlist_rows,
    playlist_url,
    video,
)

HEADER = b",Title,URL,Duration,Author\n"


def test_writes_listing_csv_and_error_table(strained, land, output):
    videos = [
        video("a", 'say "hi", \\o/', " đêm "),
        video("b", "two\r\nlines", "", length_s=None, view_count=None),
        video("c", None, None, length_s=0),
        video("hidden", fetch_error=""),
    ]
    entries = make_playlist_rows("P", ["c", "hidden", "a", "absent", "b", "c"])
    data_dir = land(videos=videos, collection_items=entries + entries[:1])
    single_url_listing(strained, data_dir, url=playlist_url("P"), output=output)

    assert Path(output).read_bytes().decode() == (
        ",Title,URL,Duration,Author\n"
        "0,,watch/c,0,\n"
        '1,"say ""hi"", \\o/",watch/a,61, đêm \n'
        '2,"two\r\nlines",watch/b,,\n'
        "3,,watch/c,0,\n"
    )
    assert collect_sorted_rows(strained.read.parquet(f"{output}_errors")) == [
        (1, "hidden", "watch/hidden", "fetch_failed", ""),
        (3, "absent", "unknown", "not_found", None),
    ]
    assert not list(Path(output).parent.glob("_listing-*"))


@pytest.mark.parametrize(
    "url", ["vid.example/a", playlist_url("gone"), f"{SITE}/@c/playlists"]
)
def test_url_without_videos_overwrites_file_with_header_only(spark, land, output, url):
    Path(output).write_text("an earlier listing")
    assert single_url_listing(
        spark, land(**make_all_outcome_tables()), url=url, output=output
    ).isEmpty()
    assert Path(output).read_bytes() == HEADER


def test_listing_does_not_overwrite_directory(spark, empty_dir, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(IsADirectoryError):
        single_url_listing(spark, empty_dir, output=str(tmp_path / "out"))


def test_single_url_key_filter_is_pushed_down_to_scan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    entries_df = get_entries_for_url(
        Catalog(session, sample_dir), f"{SITE}/@velomirwire"
    )
    assert "EqualTo(collection_key,@velomirwire)" in get_final_plan(entries_df)


def test_listings_round_trip_and_overwrite_previous_output(spark, awkward_dir, output):
    list_videos(spark, awkward_dir, urls=[playlist_url("P1")], output=output)
    listings_df = list_videos(spark, awkward_dir, output=output)
    written_rows = []
    for part_file in Path(output).glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == listings_df.columns
        written_rows += rows
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in collect_sorted_rows(listings_df)
    ]
    assert sorted(written_rows) == sorted(expected_rows)


def test_rejects_single_string_as_url_list(spark, empty_dir):
    with pytest.raises(TypeError):
        list_videos(spark, empty_dir, urls=playlist_url("P"))
