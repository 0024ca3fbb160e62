"""Small cases with hand-computed results that validate both the jobs and their reference SQL."""

import math
from datetime import date

import pytest

from reelbook.plans.catalog import history
from reelbook.plans.reports.coverage import summary_outcomes
from reelbook.plans.reports.listing import listing_as_of_request
from reelbook.plans.reports.totals import author_totals
from reelbook.plans.transcripts.search import transcript_search
from reelbook.plans.transcripts.speech_planning import transcription_batches
from tests.comparing import collect_sorted_rows
from tests.tables import (
    at,
    crawl,
    make_all_outcome_tables,
    make_fetch_row,
    make_playlist_rows,
    playlist_url,
    video,
)

MINUTES_PER_DAY = 24 * 60


def test_listing_uses_crawls_and_fetches_as_of_request_time(spark, land):
    data_dir = land(
        url_requests=[(n, playlist_url("P"), at(10 * n), at(99)) for n in (1, 2, 3)],
        collection_items=make_playlist_rows("P", "a"),
        videos=[video("a", "old"), video("b", "other")],
        collection_crawls=[
            crawl(7, "P", 20, [None, "b", "a"]),
            crawl(8, "P", 25, ["b"], "cut"),
        ],
        video_fetches=[
            make_fetch_row(4, "a", 20, title="new"),
            make_fetch_row(5, "b", 21, fetch_error=""),
        ],
    )
    listing_df = listing_as_of_request(spark, data_dir).drop(
        "URL", "Duration", "Author"
    )
    assert collect_sorted_rows(listing_df) == [
        (1, 0, "old", None, None),
        (2, 1, "other", 7, None),
        (2, 2, "new", 7, 4),
        (3, 2, "new", 7, 4),
    ]


def test_collection_changes_use_crawl_time_order_and_skip_failed_crawls(spark, land):
    crawls = [crawl(1, "P", 20, ["a", "c"]), crawl(2, "P", 10, ["c", None, "b", "b"])]
    crawls += [crawl(3, "P", 15, [], "failed"), crawl(4, "P", 30, ["c", "a"])]
    data_dir = land(
        collection_items=make_playlist_rows("P", "ab"), collection_crawls=crawls * 2
    )
    changes_df = history.collection_changes(spark, data_dir).select(
        "crawl_id", "video_id", "change"
    )
    expected = [
        (1, "a", "added"),
        (1, "b", "removed"),
        (2, "a", "removed"),
        (2, "c", "added"),
    ]
    assert collect_sorted_rows(changes_df) == expected


def test_outage_ends_at_next_successful_fetch(spark, land):
    errors = [None, "private", "", None, "gone"]
    fetches = [
        make_fetch_row(9 - minute, "v", minute, fetch_error=e)
        for minute, e in enumerate(errors)
    ]
    data_dir = land(
        video_fetches=[*fetches, fetches[1], make_fetch_row(20, "sound", 0)]
    )
    assert collect_sorted_rows(history.video_outages(spark, data_dir)) == [
        ("v", 1, at(1), at(2), 2, "", at(3)),
        ("v", 2, at(4), at(4), 1, "gone", None),
    ]


def test_view_gain_is_averaged_over_days_between_fetches(spark, land):
    view_counts = [
        ("slow", 0, 100),
        ("slow", 3 * MINUTES_PER_DAY, 200),
        ("falls", 0, 9),
        ("falls", 3 * MINUTES_PER_DAY, 8),
    ]
    view_counts += [
        ("fast", 2 * MINUTES_PER_DAY, 0),
        ("fast", 3 * MINUTES_PER_DAY, 999),
        ("fast", 3 * MINUTES_PER_DAY + 1, 40),
    ]
    fetches = [
        make_fetch_row(n, *row[:2], view_count=row[2])
        for n, row in enumerate(view_counts)
    ]
    assert collect_sorted_rows(
        history.trending_videos(spark, land(video_fetches=fetches))
    ) == [
        (date(2025, 3, 6), 1, "fast", "t", 40, 40, 40),
        (date(2025, 3, 6), 2, "slow", "t", 200, 100, 33),
    ]


def test_author_totals_include_only_reportable_videos(spark, land):
    videos = [video("b", "t", "Ann", 10, 7), video("B", "t", "Ann", 15, 7)]
    videos += [video("c", "t", "Ann", None, 99), video("d", "t", None, 3, -1)]
    entries = [
        *make_playlist_rows("P", "bBb"),
        *make_playlist_rows("Q", "c"),
        ("Channel", "@c", 0, "d"),
    ]
    assert collect_sorted_rows(
        author_totals(spark, land(videos=videos, collection_items=entries))
    ) == [
        (None, 1, -1, 3.0, "d", 0),
        ("Ann", 2, 14, 12.5, "B", 1),
    ]


def test_outcome_totals_sum_rows_and_count_distinct_videos(spark, land):
    outcomes_df = summary_outcomes(spark, land(**make_all_outcome_tables()))
    assert collect_sorted_rows(outcomes_df.where("outcome in ('all', 'speech')")) == [
        ("Channel", "all", 1, 1, 1, 61),
        ("Channel", "speech", 1, 1, 1, 61),
        ("Playlist", "all", 16, 2, 8, 8 * 61),
        ("Playlist", "speech", 6, 2, 3, 3 * 61),
        ("all", "all", 17, 3, 8, 8 * 61),
        ("all", "speech", 7, 3, 3, 3 * 61),
    ]


def test_long_video_leaves_gap_in_batch_numbers(spark, land):
    length_and_views = {
        "top": (80_000, 9),
        "tie a": (-1, 5),
        "tie b": (28_000, 5),
        "unknown": (1, None),
    }
    data_dir = land(
        videos=[
            video("mute"),
            *(
                video(video_id, "t", "a", *metrics)
                for video_id, metrics in length_and_views.items()
            ),
        ],
        media_streams=[(video_id, 4, True, None) for video_id in length_and_views],
    )
    assert collect_sorted_rows(transcription_batches(spark, data_dir)) == [
        ("tie a", 4, 0, 80_000, 2),
        ("tie b", 4, 28_000, 80_000, 2),
        ("top", 4, 80_000, 0, 0),
        ("unknown", 4, 1, 108_000, 3),
    ]


def test_transcript_search_computes_bm25_scores(spark, land):
    texts = {
        "twice": "Lava, lava!",
        "once": "cold lava and ice",
        "never": "only some ice",
    }
    tracks = [(video_id, "en", text, None) for video_id, text in texts.items()]
    data_dir = land(videos=map(video, texts), caption_tracks=tracks)
    # Two of three transcripts contain the term, and the mean document length is three terms.
    idf = math.log(1 + 1.5 / 2.5)
    assert collect_sorted_rows(transcript_search(spark, data_dir, words="lava")) == [
        ("once", 2, pytest.approx(idf * 2.2 / 2.5), "t", "cold lava and ice..."),
        ("twice", 1, pytest.approx(idf * 4.4 / 2.9), "t", "Lava, lava!..."),
    ]
