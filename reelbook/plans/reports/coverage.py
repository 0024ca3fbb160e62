"""Completeness and freshness metrics for requested reports, computed without expanding requests.

Each request refers to one collection, so report row counts are computed as sums over collections,
weighted by request count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators.joins import lookup
from reelbook.operators.metadata import failure_reason
from reelbook.operators.readings import get_current_videos, is_usable_crawl
from reelbook.operators.reports import describe_entries, filter_reported_entries
from reelbook.operators.routing import (
    get_timestamped_requests,
    count_requests_per_collection,
    route_seeds,
)
from reelbook.operators.sequences import Sequences, count_before
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.schemas import COLLECTION_KEY, VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep

TOTAL_LABEL = "all"


def summary_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
) -> DataFrame:
    """Count report summaries by source type and outcome (summary source or failure reason).

    Subtotals and the grand total are labelled `all`. Request and video counts are distinct counts
    within each row, and `total_length_s` includes each video once.
    """
    catalog = Catalog(spark, data_dir)
    entries = keep(
        _with_demand(catalog["collection_items"].distinct(), catalog, urls, site)
    )
    reported = filter_reported_entries(describe_entries(entries, catalog, load_model))
    reported = keep(reported.select(*entries.columns, "outcome", "length_s"))
    group_cols = ["type_or_all", "outcome_or_all"]
    exploded = reported.select(
        "*",
        F.explode(F.array("source_type", F.lit(TOTAL_LABEL))).alias(group_cols[0]),
        F.explode(F.array("outcome", F.lit(TOTAL_LABEL))).alias(group_cols[1]),
    )

    collection_counts = exploded.groupBy(
        *group_cols, *COLLECTION_KEY, "n_requests"
    ).count()
    request_stats = collection_counts.groupBy(*group_cols).agg(
        F.sum(F.col("count") * F.col("n_requests")).alias("n_rows"),
        F.sum("n_requests").alias("n_requests"),
    )
    distinct_videos = exploded.select(*group_cols, *VIDEO_KEY, "length_s").distinct()
    video_stats = distinct_videos.groupBy(*group_cols).agg(
        F.count("*").alias("n_videos"), F.sum("length_s").alias("total_length_s")
    )
    return request_stats.join(video_stats, group_cols).withColumnsRenamed(
        {"type_or_all": "source_type", "outcome_or_all": "outcome"}
    )


def refetch_queue(
    spark: SparkSession, data_dir: str, *, urls: Urls = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Rank videos still excluded from reports by the number of requests a refetch would fix.

    A video's status comes from its latest fetch, falling back to the catalog. `priority` starts at 1.
    """
    catalog = Catalog(spark, data_dir)
    members = catalog["collection_items"].select(*COLLECTION_KEY, *VIDEO_KEY).distinct()
    request_counts = _with_demand(members, catalog, urls, site).groupBy(*VIDEO_KEY)
    request_counts = request_counts.agg(F.sum("n_requests").alias("n_requests"))
    current_videos = get_current_videos(catalog["videos"], catalog["video_fetches"])
    statuses = request_counts.join(current_videos, VIDEO_KEY, "left").select(
        *VIDEO_KEY,
        failure_reason().alias("reason"),
        "n_requests",
        F.col("fetched_at").alias("last_fetched_at"),
    )
    return _with_priority(
        statuses.where(F.isnotnull("reason")), "n_requests", VIDEO_KEY
    )


def recrawl_queue(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Rank the collections that were requested after their last complete crawl.

    `n_waiting` counts those requests, which may have been served stale entries, and
    `waiting_since` is the earliest request time. `priority` starts at 1, ordered by most requests,
    then longest wait. A collection that was never crawled has a null `last_crawled_at`.
    """
    catalog = Catalog(spark, data_dir)
    usable_crawls = catalog["collection_crawls"].where(is_usable_crawl())
    latest_crawls = usable_crawls.groupBy(*COLLECTION_KEY).agg(
        F.max("crawled_at").alias("last_crawled_at")
    )
    requests = lookup(
        get_timestamped_requests(catalog, site), latest_crawls, COLLECTION_KEY, "left"
    )
    waiting = requests.where(
        "last_crawled_at is null or last_crawled_at < requested_at"
    )
    stale = waiting.groupBy(*COLLECTION_KEY, "last_crawled_at").agg(
        F.count("*").alias("n_waiting"), F.min("requested_at").alias("waiting_since")
    )
    return _with_priority(stale, "n_waiting", ["waiting_since", *COLLECTION_KEY])


def _with_priority(
    queue: DataFrame, demand_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `priority`, a global row number starting at 1, ordered by `demand_col` descending."""
    with_sort_key = queue.withColumn("most_wanted", -F.col(demand_col))
    ordered = Sequences.by_range(with_sort_key, [], ["most_wanted", *tie_breakers])
    numbered = ordered.scan(ahead=count_before()).rows
    return numbered.select(*queue.columns, (F.col("ahead") + 1).alias("priority"))


def _with_demand(
    entries: DataFrame, catalog: Catalog, urls: Urls, site: Site
) -> DataFrame:
    """Filter entries to the requested collections and add each collection's `n_requests`."""
    routed = route_seeds(catalog.read_seeds(urls), site)
    return lookup(entries, count_requests_per_collection(routed), COLLECTION_KEY)
