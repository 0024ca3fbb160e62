"""Jobs that derive video and collection change history from fetches and crawls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient, utc_day
from reelbook.operators.joins import lookup
from reelbook.operators.ranking import last_row_per_group, top_n_per_group
from reelbook.operators.readings import group_fetches_into_runs, is_usable_crawl
from reelbook.operators.sequences import Sequences, min_after
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY, CRAWL_ORDER, FETCH_ORDER, VIDEO_KEY
from reelbook.workspace import resolve_new_output_path, write_table


def collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos `added` to or `removed` from a collection in each usable crawl.

    Each crawl is compared with the previous one, and the first with the stored entries. Ordering
    and duplicates within a list are ignored.
    """
    catalog = Catalog(spark, data_dir)
    crawls = catalog["collection_crawls"].where(is_usable_crawl())
    crawl = F.struct(*CRAWL_ORDER)
    crawl_keys = crawls.select(*COLLECTION_KEY, *CRAWL_ORDER).distinct()
    first_crawls = crawl_keys.groupBy(*COLLECTION_KEY).agg(F.min(crawl).alias("next"))
    with_next = Sequences.by_range(crawl_keys, COLLECTION_KEY, CRAWL_ORDER).scan(
        next=min_after(crawl)
    )

    # Each membership is the current state for its own crawl and the previous state for the next.
    stored_entries = lookup(catalog["collection_items"], first_crawls, COLLECTION_KEY)
    crawled_entries = crawls.join(
        with_next.rows.select("crawl_id", "next"), "crawl_id"
    ).select(
        *COLLECTION_KEY,
        F.explode("video_ids").alias("video_id"),
        crawl.alias("own"),
        "next",
    )
    memberships = (
        crawled_entries.unionByName(stored_entries, allowMissingColumns=True)
        .unpivot([*COLLECTION_KEY, *VIDEO_KEY], ["own", "next"], "about", "crawl")
        .dropna()
    )
    membership_flags = memberships.groupBy(
        "crawl.crawl_id", *VIDEO_KEY, *COLLECTION_KEY, "crawl.crawled_at"
    ).agg(
        F.bool_or(F.col("about") == "own").alias("is_there"),
        F.bool_or(F.col("about") == "next").alias("was_there"),
    )
    change_type = F.when(F.col("is_there"), "added").otherwise("removed")
    changes = membership_flags.where("is_there != was_there")
    return changes.select(
        "crawl_id",
        *VIDEO_KEY,
        *COLLECTION_KEY,
        "crawled_at",
        change_type.alias("change"),
    )


def video_title_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each video's titles and their validity periods.

    Failed fetches and null titles are ignored. Reverting to an earlier title creates a new version.
    The current version has a null `valid_to`.
    """
    output = resolve_new_output_path(spark, output, "title_history")
    fetches = Catalog(spark, data_dir)["video_fetches"]
    valid_fetches = fetches.where("fetch_error is null and title is not null")
    runs = group_fetches_into_runs(valid_fetches, F.col("title"))
    history = runs.select(
        *VIDEO_KEY, "run_no", "state", "first_at", "next_at", "n_fetches"
    ).toDF(*VIDEO_KEY, "version", "title", "valid_from", "valid_to", "n_fetches")
    return write_table(history, output)


def video_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of failed fetches per video. An outage without `recovered_at` may be permanent."""
    fetches = Catalog(spark, data_dir)["video_fetches"]
    outages = group_fetches_into_runs(fetches, F.isnotnull("fetch_error")).where(
        "state"
    )
    return outages.select(
        *VIDEO_KEY,
        # Failed and successful runs alternate, so every second run is an outage.
        quotient(F.col("run_no") + 1, 2).alias("outage_no"),
        F.col("first_at").alias("first_failed_at"),
        F.col("last_at").alias("last_failed_at"),
        F.col("n_fetches").alias("n_failures"),
        "last_error",
        F.col("next_at").alias("recovered_at"),
    )


def trending_videos(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Rank the `top` videos by view count growth for each UTC day.

    A video's last valid fetch of each day is compared with that of the previous day with data, and
    the gain is averaged over the days between them.
    """
    fetches = Catalog(spark, data_dir)["video_fetches"]
    valid_fetches = fetches.where("fetch_error is null and view_count >= 0")
    with_day = valid_fetches.withColumn("day", utc_day(F.col("fetched_at")))
    daily_latest = last_row_per_group(with_day, [*VIDEO_KEY, "day"], FETCH_ORDER)

    # With one row per video per day, window partition size is bounded by the number of days.
    window = Window.partitionBy(*VIDEO_KEY).orderBy("day")
    gain = F.col("view_count") - F.lag("view_count").over(window)
    daily_gain = quotient(gain, F.datediff("day", F.lag("day").over(window)))
    gains = daily_latest.withColumns({"gain": gain, "daily_gain": daily_gain}).where(
        "daily_gain > 0"
    )
    ranked = top_n_per_group(gains, ["day"], [F.desc("daily_gain"), *VIDEO_KEY], top)
    return ranked.select(
        "day", "place", *VIDEO_KEY, "title", "view_count", "gain", "daily_gain"
    )
