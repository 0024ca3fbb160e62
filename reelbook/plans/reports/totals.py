"""Collection-level and author-level aggregates over reportable videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.display import format_duration, format_views
from reelbook.functions.urls import PLAYLIST
from reelbook.operators.joins import lookup, null_safe
from reelbook.operators.metadata import project_video_info, filter_reportable
from reelbook.operators.ranking import top_n_per_group
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.operators.transcripts import summarize_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY, VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep


def collection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, total duration and total views of each playlist and channel.

    A video listed at multiple positions counts once per position, except in `n_videos`.
    """
    catalog = Catalog(spark, data_dir)
    entry_counts = (
        catalog["collection_items"]
        .distinct()
        .groupBy(*COLLECTION_KEY, *VIDEO_KEY)
        .count()
    )
    n_positions = F.col("count")
    totals = (
        lookup(entry_counts, filter_reportable(catalog["videos"]), VIDEO_KEY, "left")
        .groupBy(*COLLECTION_KEY)
        .agg(
            F.sum(n_positions).alias("n_entries"),
            F.count("*").alias("n_videos"),
            F.sum(n_positions * F.isnotnull("length_s").cast("long")).alias(
                "n_reported"
            ),
            F.sum(n_positions * F.zeroifnull("length_s")).alias("total_length_s"),
            F.sum(n_positions * F.zeroifnull("view_count")).alias("total_views"),
        )
    )
    return totals.select(
        "*",
        format_duration(F.col("total_length_s")).alias("Duration"),
        format_views(F.col("total_views")).alias("Views"),
    )


def author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's video count, total views, median length, top video and playlist count.

    Author names are matched exactly, and videos with a null author are grouped into one row.
    """
    catalog = Catalog(spark, data_dir)
    videos = filter_reportable(catalog["videos"]).withColumn(
        "author", null_safe("author")
    )
    views_desc_key = F.struct(F.bitwise_not("view_count"), "video_id")
    totals = videos.groupBy("author").agg(
        F.count("*").alias("n_videos"),
        F.sum("view_count").alias("total_views"),
        F.min_by("video_id", views_desc_key).alias("top_video_id"),
    )
    playlist_items = catalog["collection_items"].where(F.col("source_type") == PLAYLIST)
    playlist_counts = lookup(playlist_items, videos, VIDEO_KEY).groupBy("author")
    playlist_counts = playlist_counts.agg(
        F.count_distinct("collection_key").alias("n_playlists")
    )

    author_stats = totals.join(_median_lengths(videos), "author").join(
        playlist_counts, "author", "left"
    )
    return author_stats.select(
        F.col("author.value").alias("author"),
        "n_videos",
        "total_views",
        "median_length_s",
        "top_video_id",
        F.zeroifnull("n_playlists").alias("n_playlists"),
    )


def top_videos_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    top: int = 5
) -> DataFrame:
    """Return the `top` most viewed videos of each playlist and channel, with their summaries.

    Ties are broken by earliest position in the collection. Only the top videos are summarized.
    """
    catalog = Catalog(spark, data_dir)
    videos = filter_reportable(catalog["videos"])
    first_entries = catalog["collection_items"].groupBy(*COLLECTION_KEY, *VIDEO_KEY)
    first_entries = first_entries.agg(F.min("item_no").alias("item_no"))
    candidates = lookup(
        first_entries, videos.select(*VIDEO_KEY, "view_count"), VIDEO_KEY
    )
    top_videos = keep(
        top_n_per_group(
            candidates, COLLECTION_KEY, [F.desc("view_count"), "item_no"], top
        )
    )

    video_ids = keep(top_videos.select(*VIDEO_KEY).distinct())
    summaries = summarize_videos(video_ids, catalog.narrowed_to(video_ids), load_model)
    digest = lookup(
        top_videos, project_video_info(videos).join(summaries, VIDEO_KEY), VIDEO_KEY
    )
    return digest.select(
        *COLLECTION_KEY, "place", *VIDEO_KEY, "Title", "Duration", "Views", "Summary"
    )


def _median_lengths(videos: DataFrame) -> DataFrame:
    """Compute each author's exact median video length from cumulative counts by length."""
    length_counts = videos.groupBy("author", "length_s").count()
    totals = length_counts.groupBy("author").agg(F.sum("count").alias("total"))
    ordered_lengths = Sequences.by_position(length_counts, ["author"], "length_s")
    ranked = lookup(
        ordered_lengths.scan(shorter=sum_before(F.col("count"))).rows,
        totals,
        ["author"],
    )
    median_rows = ranked.where(
        "2 * shorter <= total and total <= 2 * (shorter + count)"
    )
    return median_rows.groupBy("author").agg(F.avg("length_s").alias("median_length_s"))
