"""Expand requests into collection entries and estimate distinct video counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import utc_day
from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators import routing
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.schemas import COLLECTION_KEY

# A sketch has 2**14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
WEEK_DAYS = 7


def expand_collections(
    spark: SparkSession, data_dir: str, *, urls: Urls = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Expand each requested playlist or channel into all its entries, including unreadable ones."""
    catalog = Catalog(spark, data_dir)
    routed_requests = routing.route_seeds(catalog.read_seeds(urls), site)
    return routing.expand_collections(routed_requests, catalog["collection_items"])


def approx_requested_videos(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Estimate the number of distinct videos requested per UTC day and per trailing week.

    Use this to size a summary cache. Requests are never expanded: one HyperLogLog sketch is built
    per collection, and these are merged into daily and then weekly sketches.
    `n_entries`, the row count the expansion would produce, is exact.
    """
    catalog = Catalog(spark, data_dir)
    request_counts = (
        routing.get_timestamped_requests(catalog, site)
        .groupBy(*COLLECTION_KEY, utc_day(F.col("requested_at")).alias("day"))
        .agg(F.count("*").alias("n_requests"))
    )
    entries = catalog["collection_items"].distinct()
    collection_sketches = entries.groupBy(*COLLECTION_KEY).agg(
        F.count("*").alias("size"),
        F.hll_sketch_agg("video_id", SKETCH_BITS).alias("videos"),
    )
    daily_sketches = (
        request_counts.join(collection_sketches, COLLECTION_KEY)
        .groupBy("day")
        .agg(
            F.sum(F.col("n_requests") * F.col("size")).alias("n_entries"),
            F.hll_union_agg("videos").alias("videos"),
        )
    )

    exploded_days = daily_sketches.withColumn(
        "age", F.explode(F.lit(list(range(WEEK_DAYS))))
    )
    is_last_day = F.col("age") == 0
    estimates = exploded_days.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(
        F.max(F.when(is_last_day, F.col("n_entries"))).alias("n_entries"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("videos"))).alias("videos_day"),
        F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("videos_week"),
    )
    return estimates.where(F.isnotnull("n_entries"))
