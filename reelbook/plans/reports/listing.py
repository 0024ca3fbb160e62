"""Listings: the title, URL, length in seconds and author of a collection's readable videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import CHANNEL, DEFAULT_SITE, Site
from reelbook.operators import readings
from reelbook.operators.graphs import resolve_chains
from reelbook.operators.joins import many_to_many_join, anti_join, lookup, null_safe
from reelbook.operators.metadata import (
    drop_failed,
    failed_videos,
    lookup_video,
    project_listing,
)
from reelbook.operators.ranking import last_row_per_group
from reelbook.operators.reports import build_listing_entries, expand_per_request
from reelbook.operators.routing import (
    get_timestamped_requests,
    get_entries_for_url,
    get_requested_entries,
    route_seeds,
    get_unrouted_seeds,
    with_route,
)
from reelbook.sources.catalog import Catalog, UrlFiles, Urls
from reelbook.sources.csv_exports import (
    LISTING_COLUMNS,
    write_export_errors,
    write_listing_csv,
    write_listing_file,
)
from reelbook.sources.exports import write_side_table
from reelbook.sources.records import OK, read_record_files
from reelbook.sources.schemas import (
    COLLECTION_KEY,
    CRAWL_ORDER,
    FETCH_ORDER,
    REQUESTED_ENTRY_KEY,
    VIDEO_KEY,
    VIDEO_FIELDS,
    VIDEO_KEY_FIELDS,
)
from reelbook.workspace import (
    keep,
    materialize_narrow,
    keeps_only_result,
    resolve_output_path,
    run_concurrently,
)

EXAMPLE_CHANNEL = "https://www.videosite.example/@velomirwire"


def single_url_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str = EXAMPLE_CHANNEL,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Write the listing of one playlist or channel, in its original order, to the CSV file `output`.

    Unreadable videos are skipped and written to `<output>_errors`. An unsupported URL or unknown
    collection produces a header-only file.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "listing.csv")
    entries = get_entries_for_url(catalog, url, site)
    if entries is None:
        entries = catalog["collection_items"].limit(0)
    enriched = _with_video_metadata(entries, catalog)
    listing, _ = run_concurrently(
        spark,
        lambda: materialize_narrow(
            project_listing(build_listing_entries(enriched), "row_index")
        ),
        lambda: write_export_errors(
            failed_videos(enriched, ["item_no", *VIDEO_KEY]), output
        ),
    )
    write_listing_file(listing, output)
    return listing


def list_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Write the listing of every requested playlist and channel to the CSV directory `output`.

    `row_index` numbers each request's rows from 0. Each unreadable entry in the requested
    collections is written once to `<output>_errors`.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "listings")
    routed = materialize_narrow(route_seeds(catalog.read_seeds(urls), site))
    enriched = _get_requested_videos(routed, catalog)
    rows = expand_per_request(routed, build_listing_entries(enriched), enriched)
    listings = keep(project_listing(rows, *REQUESTED_ENTRY_KEY, "row_index"))
    unreadable = failed_videos(enriched, [*COLLECTION_KEY, "item_no", *VIDEO_KEY])
    run_concurrently(
        spark,
        lambda: write_export_errors(unreadable, output),
        lambda: write_listing_csv(listings, output, REQUESTED_ENTRY_KEY),
    )
    return listings


@keeps_only_result
def listing_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    url_files: str,
    record_files: str,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Write listings to the CSV directory `output` from URL text files and JSON Lines metadata.

    `url_files` and `record_files` can each be a file or a directory, and `data_dir` only needs to
    contain the entries. Each row records its source line numbers in `url_line` and `record_line`.
    The last valid record for each video is used, even if it reports a failed fetch.

    Bad lines never fail the job. Schema violations go to `<output>_quarantine`, lines that are not
    playlist or channel URLs to `<output>_unrouted`, and unreadable entries to `<output>_errors`.
    """
    catalog, output = Catalog(spark, data_dir), resolve_output_path(
        spark, output, "listings"
    )
    seeds, records = run_concurrently(
        spark,
        lambda: catalog.read_seeds(UrlFiles(url_files)),
        lambda: keep(
            read_record_files(spark, record_files, VIDEO_FIELDS, VIDEO_KEY_FIELDS)
        ),
    )
    is_valid = F.col("status") == OK
    videos = last_row_per_group(
        records.where(is_valid).select("line_no", *VIDEO_FIELDS), VIDEO_KEY, ["line_no"]
    )
    routed = keep(with_route(seeds, site))
    enriched = keep(lookup_video(get_requested_entries(routed, catalog), videos))
    rows = expand_per_request(routed, build_listing_entries(enriched), enriched)
    column_renames = {"request_id": "url_line", "line_no": "record_line"}
    keys = ["url_line", "item_no", "row_index"]
    listings = project_listing(
        rows.withColumnsRenamed(column_renames), *keys, "record_line"
    )
    listings = keep(listings.select(*keys, *LISTING_COLUMNS, "record_line"))

    rejected = records.where(~is_valid).select("line_no", "payload", "status")
    unrouted = get_unrouted_seeds(seeds, site)
    unreadable = failed_videos(
        enriched, [*COLLECTION_KEY, "item_no", *VIDEO_KEY, "line_no"]
    )
    run_concurrently(
        spark,
        lambda: write_side_table(
            rejected.withColumnsRenamed(column_renames), output, "quarantine"
        ),
        lambda: write_side_table(
            unrouted.withColumnsRenamed(column_renames), output, "unrouted"
        ),
        lambda: write_export_errors(
            unreadable.withColumnsRenamed(column_renames), output
        ),
        lambda: write_listing_csv(listings, output, keys),
    )
    return listings


def list_renamed_channels(
    spark: SparkSession, data_dir: str, *, urls: Urls = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Recover the listings that `list_videos` misses because a channel has changed its key.

    A requested channel key with no entries is resolved through its redirects to `final_key`.
    Redirect cycles and dead ends produce no rows.
    """
    catalog = Catalog(spark, data_dir)
    channels = route_seeds(catalog.read_seeds(urls), site).where(
        F.col("source_type") == CHANNEL
    )
    unmatched = anti_join(channels, catalog["collection_items"], COLLECTION_KEY)
    chains = resolve_chains(catalog["channel_aliases"].toDF("source", "target"))
    renamed = lookup(
        unmatched, chains.toDF("collection_key", "end", "hops"), ["collection_key"]
    )
    routed = keep(
        renamed.select(
            "request_id", "source_type", F.col("end").alias("collection_key")
        )
    )
    enriched = _get_requested_videos(routed, catalog)
    rows = expand_per_request(routed, build_listing_entries(enriched), enriched)
    rows = rows.withColumnRenamed("collection_key", "final_key")
    return project_listing(rows, *REQUESTED_ENTRY_KEY, "final_key", "row_index")


def listing_as_of_request(
    spark: SparkSession, data_dir: str, *, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Reconstruct each listing as of its request time.

    Entries come from the latest usable crawl as of that time, and metadata from each video's
    latest fetch as of that time. `crawl_id` and `fetch_id` identify them, and are null when none
    existed yet and the stored table was used instead.
    """
    catalog = Catalog(spark, data_dir)
    crawls = catalog["collection_crawls"].where(readings.is_usable_crawl())
    fetches = catalog["video_fetches"]
    requests = get_timestamped_requests(catalog, site)

    requests = keep(
        readings.as_of_join(
            requests, "requested_at", crawls, COLLECTION_KEY, CRAWL_ORDER
        )
    )
    entries = _union_versions(
        catalog["collection_items"], readings.explode_crawl_entries(crawls), "crawl_id"
    )
    rows = many_to_many_join(
        requests.withColumn("version", null_safe("crawl_id")),
        entries,
        [*COLLECTION_KEY, "version"],
    ).select(*REQUESTED_ENTRY_KEY, "requested_at", "crawl_id", "video_id")

    rows = readings.as_of_join(rows, "requested_at", fetches, VIDEO_KEY, FETCH_ORDER)
    metadata = drop_failed(_union_versions(catalog["videos"], fetches, "fetch_id"))
    rows = lookup(
        rows.withColumn("version", null_safe("fetch_id")),
        metadata,
        [*VIDEO_KEY, "version"],
    )
    listings = project_listing(rows, *REQUESTED_ENTRY_KEY, "crawl_id", "fetch_id")
    return listings.select(
        *REQUESTED_ENTRY_KEY, *LISTING_COLUMNS, "crawl_id", "fetch_id"
    )


def _get_requested_videos(routed: DataFrame, catalog: Catalog) -> DataFrame:
    return _with_video_metadata(get_requested_entries(routed, catalog), catalog)


def _with_video_metadata(entries: DataFrame, catalog: Catalog) -> DataFrame:
    bucketed = catalog.bucketed("videos")
    videos = bucketed.having(entries) if bucketed else catalog["videos"]
    return materialize_narrow(lookup_video(entries, videos))


def _union_versions(base: DataFrame, updates: DataFrame, version_col: str) -> DataFrame:
    """Union and deduplicate base rows and later updates, deriving `version` from `version_col`."""
    combined = base.unionByName(updates, allowMissingColumns=True)
    return combined.select(
        *base.columns, null_safe(version_col).alias("version")
    ).distinct()
