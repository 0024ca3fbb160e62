"""Look up video metadata, separate valid rows from failed ones, and project output columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.display import format_duration, format_views
from reelbook.operators.joins import salted_lookup
from reelbook.sources.schemas import VIDEO_KEY

# Numeric columns the report must format, mapped to the failure reason used when they are null.
_MISSING_REASONS = {"length_s": "no_length", "view_count": "no_views"}
REPORT_NUMBERS = tuple(_MISSING_REASONS)

# Failure reason and placeholder URL for videos missing from the catalog.
NOT_FOUND = "not_found"
UNKNOWN_URL = "unknown"


def lookup_video(df: DataFrame, videos: DataFrame) -> DataFrame:
    """Join video metadata onto `df`. The metadata columns are null for unmatched videos."""
    return salted_lookup(df, videos, VIDEO_KEY)


def drop_failed(videos: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Keep the videos that were fetched successfully and have no null `required` column."""
    is_valid = F.isnull("fetch_error")
    for name in ("watch_url", *required):
        is_valid &= F.isnotnull(name)
    return videos.where(is_valid)


def filter_reportable(videos: DataFrame) -> DataFrame:
    """Keep the videos eligible for a report, which unlike a listing requires length and views."""
    return drop_failed(videos, REPORT_NUMBERS)


def failure_reason(required: Sequence[str] = REPORT_NUMBERS) -> Column:
    """Return the reason `drop_failed` rejects a looked-up video, or null if it is valid."""
    reason = F.when(F.isnull("watch_url"), NOT_FOUND)
    reason = reason.when(F.isnotnull("fetch_error"), "fetch_failed")
    for name in required:
        reason = reason.when(F.isnull(name), _MISSING_REASONS[name])
    return reason


def failed_videos(
    df: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return `keys`, `url`, `reason` and `message` for the rows rejected by `drop_failed`."""
    failures = df.select(
        *keys,
        F.coalesce("watch_url", F.lit(UNKNOWN_URL)).alias("url"),
        failure_reason(required).alias("reason"),
        F.col("fetch_error").alias("message"),
    )
    return failures.where(F.isnotnull("reason"))


def project_listing(df: DataFrame, *keys: str) -> DataFrame:
    """Select `keys` and the unformatted listing columns `Title`, `URL`, `Duration` and `Author`."""
    projected = df.select(*keys, "title", "watch_url", "length_s", "author")
    return projected.toDF(*keys, "Title", "URL", "Duration", "Author")


def info_columns() -> list[Column]:
    """Return the formatted display columns `Title`, `URL`, `Duration`, `Author` and `Views`."""
    return [
        F.col("title").alias("Title"),
        F.col("watch_url").alias("URL"),
        format_duration(F.col("length_s")).alias("Duration"),
        F.col("author").alias("Author"),
        format_views(F.col("view_count")).alias("Views"),
    ]


def project_video_info(videos: DataFrame) -> DataFrame:
    """Select `video_id` and the display columns."""
    return videos.select("video_id", *info_columns())
