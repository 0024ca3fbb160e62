"""Streaming jobs that monitor video fetches and collection crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.sources.catalog import Catalog
from reelbook.sources.lookup_tables import KeyedLookupTable
from reelbook.sources.schemas import COLLECTION_KEY, FETCH_ORDER, VIDEO_KEY
from reelbook.sources.stored_tables import KeyedTable
from reelbook.streaming.feed import LANDED_FILES, Feed
from reelbook.workspace import keep, resolve_output_path

_STATUS_SCHEMA = (
    "video_id string, last_fetched_at timestamp, last_good_at timestamp, last_good_id bigint,"
    " title string, view_count bigint, n_failures_since bigint"
)
_FAILURES_SCHEMA = "video_id string, fetched_at timestamp, fetch_id bigint"
_FIRST_SEEN_SCHEMA = (
    "video_id string, first_seen_at timestamp, crawl_id bigint, source_type string,"
    " collection_key string"
)


def stream_video_status(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    output: str | None = None,
) -> DataFrame:
    """Maintain each video's last successfully fetched metadata and its failure count since then.

    The latest fetches are kept in streaming state, so batches never read the status table. A late
    successful fetch can fall between failures that were already counted, so failures after each
    video's last success are stored individually in `<output>_open_failures`. Each batch reads
    only the buckets of that table that contain its videos.
    """
    output = resolve_output_path(spark, output, "video_status")
    status_table = KeyedTable(spark, output, _STATUS_SCHEMA, VIDEO_KEY)
    failure_table = KeyedLookupTable(
        spark, f"{output}_open_failures", _FAILURES_SCHEMA, VIDEO_KEY
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        latest_df = batch_df.where(F.isnull("failure")).select(
            *VIDEO_KEY, "last_fetched_at", "good.*"
        )
        failed_df = batch_df.where(F.isnotnull("failure")).select(
            *VIDEO_KEY, "failure.*"
        )
        prev_open_df = keep(failure_table.read(matching=latest_df.select(*VIDEO_KEY)))
        candidates_df = lookup(failed_df.union(prev_open_df), latest_df, VIDEO_KEY)
        is_open = F.struct(*FETCH_ORDER) > F.struct("last_good_at", "last_good_id")
        open_df = keep(
            candidates_df.where(is_open).select(*failure_table.columns).distinct()
        )
        failure_table.upsert(
            batch_id, open_df, cleared=prev_open_df.select(*VIDEO_KEY).distinct()
        )

        counts_df = open_df.groupBy(*VIDEO_KEY).agg(
            F.count("*").alias("n_failures_since")
        )
        status_table.upsert(
            batch_id,
            latest_df.join(counts_df, VIDEO_KEY, "left").fillna(
                {"n_failures_since": 0}
            ),
        )

    fetches_df = feed.read(Catalog(spark, data_dir), "video_fetches")
    feed.run(_summarize_fetches(fetches_df), output, write_batch, stateful=True)
    return status_table.read().drop("last_good_id")


def stream_new_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    output: str | None = None,
) -> DataFrame:
    """Record the earliest successful crawl that lists each video missing from the catalog.

    A late crawl with an earlier event time replaces the stored record. First-seen records are kept
    in streaming state, so a batch never reads the output table and writes only its own videos.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "new_videos")
    table = KeyedTable(spark, output, _FIRST_SEEN_SCHEMA, VIDEO_KEY)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        catalog.catch_up()
        known_videos_df = catalog.around("videos", batch_df)
        table.upsert(batch_id, batch_df.join(known_videos_df, VIDEO_KEY, "left_anti"))

    crawls_df = feed.read(catalog, "collection_crawls").where(F.isnull("fetch_error"))
    occurrence = F.struct(
        F.col("crawled_at").alias("first_seen_at"), "crawl_id", *COLLECTION_KEY
    )
    exploded_df = crawls_df.withColumn(
        "video_id", F.explode(F.array_compact("video_ids"))
    )
    first_seen_df = exploded_df.groupBy(*VIDEO_KEY).agg(
        F.min(occurrence).alias("first")
    )
    feed.run(
        first_seen_df.select(*VIDEO_KEY, "first.*"), output, write_batch, stateful=True
    )
    return table.read()


def _summarize_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return each video's `last_fetched_at` and last success (`good`), plus a row per `failure`."""
    is_success = F.isnull("fetch_error")
    summary_key = F.array(F.lit(None))
    group_keys = F.when(is_success, summary_key).otherwise(
        F.array(F.lit(None), F.struct(*FETCH_ORDER))
    )
    metadata = F.struct(
        F.col("fetched_at").alias("last_good_at"),
        F.col("fetch_id").alias("last_good_id"),
        "title",
        "view_count",
    )
    grouped = fetches_df.withColumn("failure", F.explode(group_keys)).groupBy(
        *VIDEO_KEY, "failure"
    )
    return grouped.agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(is_success, metadata)).alias("good"),
    )
