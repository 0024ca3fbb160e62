"""Steps that transform a requested URL into an indexed listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import urls
from reelbook.operators import metadata, reports, routing
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY, VIDEO_KEY


def read_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with their raw URLs."""
    return Catalog(spark, data_dir).read_seeds().distinct()


def is_site_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's URL references the site."""
    on_site = urls.is_site_url(F.col("url"))
    return read_seeds(spark, data_dir).withColumn("on_site", on_site)


def normalize_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request's URL to include a scheme."""
    normalized = urls.normalize_url(F.col("url"))
    return read_seeds(spark, data_dir).withColumn("normalized_url", normalized)


def expand_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each requested playlist."""
    return _expand_requests(Catalog(spark, data_dir), urls.PLAYLIST)


def expand_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each requested channel."""
    return _expand_requests(Catalog(spark, data_dir), urls.CHANNEL)


def lookup_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored entry with video metadata and any reason for exclusion from reports."""
    return _get_entries_with_metadata(Catalog(spark, data_dir)).withColumn(
        "reason", metadata.failure_reason()
    )


def drop_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that were fetched successfully."""
    return metadata.drop_failed(Catalog(spark, data_dir)["videos"]).drop("fetch_error")


def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns for every readable video."""
    return metadata.project_listing(drop_failed(spark, data_dir), *VIDEO_KEY)


def add_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row index of every readable entry within its collection's listing."""
    listing_entries = reports.build_listing_entries(
        _get_entries_with_metadata(Catalog(spark, data_dir))
    )
    return listing_entries.select(*COLLECTION_KEY, "item_no", *VIDEO_KEY, "row_index")


def _expand_requests(catalog: Catalog, source_type: str) -> DataFrame:
    matches_type = F.col("source_type") == source_type
    routed_requests = routing.route_seeds(catalog.read_seeds()).where(matches_type)
    return routing.expand_collections(
        routed_requests, catalog["collection_items"].where(matches_type)
    )


def _get_entries_with_metadata(catalog: Catalog) -> DataFrame:
    entries = catalog["collection_items"].distinct()
    videos = catalog["videos"]
    enriched_entries = metadata.lookup_video(entries, videos)
    return enriched_entries.select(*entries.columns, *videos.drop(*VIDEO_KEY).columns)
