"""Approximate aggregations match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from reelbook.plain_sql import plain_sql
from reelbook.plans.catalog.validation import approx_length_view_quantiles
from reelbook.plans.requests.expansion import approx_requested_videos
from tests.comparing import collect_sorted_rows, run_sql, get_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, sample_root):
    if request.param == "large":
        return str(sample_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_video_counts_are_within_tolerance(strained, data_dir):
    request_dates = run_sql(
        "SELECT request_id, requested_at::DATE FROM url_requests", data_dir
    )
    day_by_request = dict(collect_sorted_rows(request_dates))
    videos_by_day = defaultdict(list)
    for request_id, *_, video_id in get_sql_rows("expand_collections", data_dir):
        videos_by_day[day_by_request[request_id]].append(video_id)

    def expected_distinct_count(last_day, n_days):
        window_days = (
            day for day in videos_by_day if 0 <= (last_day - day).days < n_days
        )
        return pytest.approx(
            len({video for day in window_days for video in videos_by_day[day]}),
            rel=0.03,
        )

    assert collect_sorted_rows(approx_requested_videos(strained, data_dir)) == [
        (
            day,
            len(videos_by_day[day]),
            expected_distinct_count(day, 1),
            expected_distinct_count(day, 7),
        )
        for day in sorted(videos_by_day)
    ]


def test_approx_length_and_view_quantiles_are_within_rank_tolerance(strained, data_dir):
    language_by_video = {
        row[0]: row[1] for row in get_sql_rows("pick_caption", data_dir)
    }
    series = defaultdict(list)
    for video in run_sql(plain_sql("drop_failed"), data_dir).to_pylist():
        for measure in ("length_s", "view_count"):
            if video[measure] is not None and video[measure] >= 0:
                for group in (language_by_video.get(video["video_id"], "none"), "all"):
                    series[group, measure].append(video[measure])

    rows = collect_sorted_rows(approx_length_view_quantiles(strained, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(series) for p in (50, 90, 99)
    ]
    for group, measure, percentile, n_values, estimate in rows:
        values = sorted(series[group, measure])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )
