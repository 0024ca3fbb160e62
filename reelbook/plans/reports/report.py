"""Reports: formatted metadata and a summary for each video of a playlist or channel."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators import metadata, reports
from reelbook.operators.routing import get_entries_for_url, route_seeds
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.csv_exports import write_export_errors, write_report_file
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import (
    frees_scratch,
    materialize_narrow,
    materialize_with_cleanup,
    resolve_new_output_path,
    resolve_output_path,
    run_concurrently,
    write_table,
)

EXAMPLE_PLAYLIST = "https://www.videosite.example/playlist?list=PLq7Vn2xArchive0Tz"


def video_info(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Format the metadata of every video for display.

    Videos that are unreadable or missing a length or view count are written to `<output>_dropped`
    with their URL and the reason.
    """
    output = resolve_new_output_path(spark, output, "video_info")
    videos = Catalog(spark, data_dir)["videos"]
    write_table(
        metadata.failed_videos(videos, VIDEO_KEY, metadata.REPORT_NUMBERS),
        f"{output}_dropped",
    )
    return write_table(
        metadata.project_video_info(metadata.filter_reportable(videos)), output
    )


def single_url_report(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str = EXAMPLE_PLAYLIST,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Write the report for one playlist or channel as a single CSV file in the directory `output`.

    Shows the first rows and writes dropped videos and failed summaries to `<output>_errors`.
    An unsupported URL returns an empty DataFrame and writes nothing.
    """
    catalog = Catalog(spark, data_dir)
    entries = get_entries_for_url(catalog, url, site)
    if entries is None:
        return spark.createDataFrame([], reports.REPORT_SCHEMA).drop("request_id")

    output = resolve_output_path(spark, output, "report")
    enriched = materialize_with_cleanup(
        spark,
        lambda: reports.describe_entries(
            materialize_narrow(entries), catalog, load_model
        ),
    )
    report = reports.project_report(enriched, "item_no")
    run_concurrently(
        spark,
        lambda: write_export_errors(
            reports.get_entry_errors(enriched, "item_no"), output
        ),
        lambda: reports.show(report, ["item_no"]),
        lambda: write_report_file(report, output),
    )
    return report


def video_report(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Write the report for every requested playlist and channel to the CSV directory `output`.

    Returns one row per request and entry whose video is readable and has a length and a view
    count. Each distinct video is summarized once, and its rows are kept if summarization fails.
    Shows the first rows and writes the `collect_errors` table to `<output>_errors`.
    """
    catalog = Catalog(spark, data_dir)
    routed = materialize_narrow(route_seeds(catalog.read_seeds(urls), site))
    results = reports.serve_requests(routed, catalog, load_model)
    return reports.export_report(
        routed, results, resolve_output_path(spark, output, "report")
    )


@frees_scratch
def collect_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Collect every `video_report` error with its URL, stage and reason.

    The stage is `collection` for a request with no entries, `metadata` for an entry dropped from
    the report, and `summary` for a report row with no summary. The stored table also includes the
    speech model's error messages in `model_error`.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_new_output_path(spark, output, "errors")
    routed = materialize_narrow(route_seeds(catalog.read_seeds(urls), site))
    results = reports.serve_requests(routed, catalog, load_model)
    return write_table(reports.collect_errors(routed, results), output).drop(
        "model_error"
    )
