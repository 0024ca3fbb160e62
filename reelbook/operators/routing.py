"""Resolve requested URLs to playlists and channels, and look up their entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.text import explode_non_empty
from reelbook.functions.urls import (
    CHANNEL,
    DEFAULT_SITE,
    PLAYLIST,
    Site,
    classify_url,
    collection_key,
)
from reelbook.operators.joins import many_to_many_join
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY


def with_route(seeds: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Keep rows whose `url` is a playlist or channel, adding `source_type` and `collection_key`.

    The key is null if the URL does not identify a specific collection, e.g. `/@name/playlists`.
    """
    source_type = F.col("source_type")
    classified = seeds.withColumn(
        "source_type", explode_non_empty(classify_url(F.col("url"), site))
    )
    routed = classified.where(_is_collection_label(source_type))
    return routed.withColumn(
        "collection_key", collection_key(F.col("url"), source_type)
    )


def route_seeds(seeds: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Apply `with_route` and deduplicate the requests."""
    return with_route(seeds, site).distinct()


def get_unrouted_seeds(seeds: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the distinct requests that `route_seeds` filters out, with their `url_class`."""
    url_class = F.col("url_class")
    classified = seeds.withColumn("url_class", classify_url(F.col("url"), site))
    return classified.where(
        url_class.isNull() | ~_is_collection_label(url_class)
    ).distinct()


def get_timestamped_requests(catalog: Catalog, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the distinct ingested requests that have a collection key, with `requested_at`."""
    routed = with_route(catalog["url_requests"], site).where(
        F.isnotnull("collection_key")
    )
    return routed.select("request_id", "requested_at", *COLLECTION_KEY).distinct()


def count_requests_per_collection(routed: DataFrame) -> DataFrame:
    """Return `n_requests` per collection, so totals can be computed without a fan-out join."""
    return routed.groupBy(*COLLECTION_KEY).agg(F.count("*").alias("n_requests"))


def get_requested_entries(routed: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct entries of the requested collections."""
    return catalog.having("collection_items", routed).distinct()


def expand_collections(routed: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per request and collection entry. A video at two positions yields two rows."""
    joined = many_to_many_join(
        routed.select("request_id", *COLLECTION_KEY), items.distinct(), COLLECTION_KEY
    )
    return joined.select("request_id", "item_no", *COLLECTION_KEY, "video_id")


def get_entries_for_url(
    catalog: Catalog, url: str, site: Site = DEFAULT_SITE
) -> DataFrame | None:
    """Return the collection entries for `url`, or None if it is not a playlist or channel.

    The URL is resolved first so that its key can be pushed down to the entries scan as a filter.
    """
    routed = with_route(catalog.read_seeds([url]), site)
    route = routed.first()
    if route is None:
        return None
    if catalog.bucketed("collection_items"):
        return get_requested_entries(routed, catalog)
    entries = catalog["collection_items"]
    for name in COLLECTION_KEY:
        entries = entries.where(F.col(name) == route[name])
    return entries.distinct()


def _is_collection_label(label: Column) -> Column:
    return label.isin(PLAYLIST, CHANNEL)
