"""Parse, classify and route requested URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import urls as url_functions
from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators.routing import route_seeds, get_unrouted_seeds
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.schemas import COLLECTION_KEY
from reelbook.workspace import resolve_new_output_path, write_table


def url_parts(spark: SparkSession, data_dir: str, *, urls: Urls = None) -> DataFrame:
    """Parse each request's URL, even if malformed, into path, query and decoded parameters."""
    seeds = Catalog(spark, data_dir).read_seeds(urls).distinct()
    parts = seeds.select(
        "request_id", url_functions.url_parts(F.col("url")).alias("parts")
    )
    return parts.select("request_id", "parts.*")


def classify_url(
    spark: SparkSession, data_dir: str, *, urls: Urls = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Classify each request's URL as a playlist, a channel, a single video or off-site."""
    seeds = Catalog(spark, data_dir).read_seeds(urls)
    labels = seeds.select(
        "request_id",
        url_functions.is_site_url(F.col("url"), site).alias("on_site"),
        url_functions.classify_url(F.col("url"), site).alias("url_class"),
    )
    return labels.distinct()


def route_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Resolve each playlist or channel request to its collection key.

    All other requests are written to `<output>_unrouted` with their classification.
    """
    output = resolve_new_output_path(spark, output, "routed_requests")
    seeds = Catalog(spark, data_dir).read_seeds(urls)
    write_table(get_unrouted_seeds(seeds, site), f"{output}_unrouted")
    return write_table(
        route_seeds(seeds, site).select("request_id", *COLLECTION_KEY), output
    )
