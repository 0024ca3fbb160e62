"""Build listings, reports and their error tables.

All processing is per video or per entry. Only the final join fans entries out to the requests for
their collection, so a popular playlist costs little more than its output rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import (
    many_to_many_join,
    semi_join,
    anti_join,
    plan_many_to_many_join,
)
from reelbook.operators.metadata import (
    NOT_FOUND,
    UNKNOWN_URL,
    drop_failed,
    failure_reason,
    info_columns,
    lookup_video,
    filter_reportable,
)
from reelbook.operators.routing import get_requested_entries
from reelbook.operators.sequences import Sequences, count_before
from reelbook.operators.transcripts import summarize_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.csv_exports import (
    REPORT_COLUMNS,
    write_export_errors,
    write_report_csv,
)
from reelbook.sources.schemas import COLLECTION_KEY, REQUESTED_ENTRY_KEY, VIDEO_KEY
from reelbook.workers.speech import SpeechLoader
from reelbook.workspace import (
    materialize_narrow,
    materialize_with_cleanup,
    run_concurrently,
)

PREVIEW_ROWS = 20

REPORT_SCHEMA = (
    "request_id bigint, item_no bigint, Title string, URL string, Duration string,"
    " Author string, Views string, Source_Type string, Summary string"
)
ERRORS_SCHEMA = (
    "request_id bigint, item_no bigint, stage string, url string, reason string, message string,"
    " model_error string"
)


def add_row_index(entries: DataFrame) -> DataFrame:
    """Add a contiguous, 0-based `row_index` within each collection, ordered by `item_no`."""
    collections = Sequences.by_position(entries, COLLECTION_KEY, "item_no")
    return collections.scan(row_index=count_before()).rows


def build_listing_entries(entries_with_metadata: DataFrame) -> DataFrame:
    """Drop entries whose video is missing or failed to fetch, then index the remaining rows."""
    return add_row_index(
        drop_failed(entries_with_metadata).drop("view_count", "fetch_error")
    )


def expand_per_request(
    routed: DataFrame, df: DataFrame, entries: DataFrame
) -> DataFrame:
    """Fan out each row of `df` to every request for its collection, adding `request_id`.
    `df` must be derived from the materialized `entries`."""
    return many_to_many_join(
        routed.select("request_id", *COLLECTION_KEY), df, COLLECTION_KEY, entries
    )


def get_reportable_videos(entries: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per reportable video referenced by `entries`."""
    return semi_join(filter_reportable(videos), entries, VIDEO_KEY)


def describe_videos(videos: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each video's report columns, `length_s`, `outcome`, and any rejection reason
    (`dropped_for`) and error `message`. Formatting is applied here, once per video."""
    return videos.join(summaries, VIDEO_KEY, "left").select(
        *VIDEO_KEY,
        *info_columns(),
        "Summary",
        "length_s",
        "outcome",
        failure_reason().alias("dropped_for"),
        F.coalesce("fetch_error", "message").alias("message"),
        "model_error",
        "n_bytes",
    )


def attach_descriptions(
    entries: DataFrame, videos: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Enrich entries with the `describe_videos` columns, keeping those with no matching video."""
    enriched = lookup_video(entries, describe_videos(videos, summaries))
    drop_reason = F.when(F.isnull("URL"), NOT_FOUND).otherwise(F.col("dropped_for"))
    return enriched.withColumn("dropped_for", drop_reason)


def describe_entries(
    entries: DataFrame, catalog: Catalog, load_model: SpeechLoader
) -> DataFrame:
    """Enrich the materialized `entries` with video metadata and summaries of reportable videos."""
    videos = materialize_narrow(catalog.having("videos", entries))
    summaries = summarize_videos(
        filter_reportable(videos), catalog.narrowed_to(videos), load_model
    )
    return attach_descriptions(entries, videos, summaries)


def serve_requests(
    routed: DataFrame, catalog: Catalog, load_model: SpeechLoader
) -> DataFrame:
    """Materialize and return one enriched row per routed request and entry of its collection."""

    def build_request_entries() -> DataFrame:
        entries = materialize_narrow(get_requested_entries(routed, catalog))
        enriched, join_to_requests = run_concurrently(
            catalog.spark,
            lambda: describe_entries(entries, catalog, load_model),
            lambda: plan_many_to_many_join(
                routed.select("request_id", *COLLECTION_KEY), entries, COLLECTION_KEY
            ),
        )
        return join_to_requests(enriched)

    return materialize_with_cleanup(catalog.spark, build_request_entries)


def filter_reported_entries(enriched: DataFrame) -> DataFrame:
    """Keep the enriched entries that have no rejection reason."""
    return enriched.where(F.isnull("dropped_for"))


def project_report(
    enriched: DataFrame, *keys: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select `keys`, the seven report columns and the `also` columns from reportable entries."""
    reportable = filter_reported_entries(enriched).withColumnRenamed(
        "source_type", "Source_Type"
    )
    return reportable.select(*keys, *REPORT_COLUMNS, *also)


def get_entry_errors(enriched: DataFrame, *keys: str) -> DataFrame:
    """Return `keys`, `stage`, `url`, `reason`, `message` and `model_error` for entries that are
    dropped from the report (stage `metadata`) or included without a summary (stage `summary`).
    """
    return enriched.where("dropped_for is not null or Summary is null").select(
        *keys,
        F.when(F.isnull("dropped_for"), "summary").otherwise("metadata").alias("stage"),
        F.coalesce("URL", F.lit(UNKNOWN_URL)).alias("url"),
        F.coalesce("dropped_for", "outcome").alias("reason"),
        "message",
        "model_error",
    )


def collect_errors(routed: DataFrame, request_entries: DataFrame) -> DataFrame:
    """Union the `get_entry_errors` rows for `request_entries` with an error at stage
    `collection` for each routed request that matched no entries."""
    unmatched_requests = anti_join(routed, request_entries, COLLECTION_KEY).select(
        "request_id",
        F.lit("collection").alias("stage"),
        "url",
        F.when(F.isnull("collection_key"), "no_key")
        .otherwise(NOT_FOUND)
        .alias("reason"),
    )
    return get_entry_errors(request_entries, *REQUESTED_ENTRY_KEY).unionByName(
        unmatched_requests, allowMissingColumns=True
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n` rows in `order_by` order without a full sort."""
    return df.orderBy(*order_by).limit(n)


def show(report: DataFrame, order_by: Sequence[str]) -> None:
    """Print a `preview` of the report without truncating values."""
    preview(report, order_by).show(PREVIEW_ROWS, truncate=False)


def export_report(
    routed: DataFrame, request_entries: DataFrame, output_dir: str
) -> DataFrame:
    """Write the report and errors for `request_entries`, print a preview and return the report."""
    report = project_report(request_entries, *REQUESTED_ENTRY_KEY)
    run_concurrently(
        request_entries.sparkSession,
        lambda: write_export_errors(
            collect_errors(routed, request_entries), output_dir
        ),
        lambda: show(report, REQUESTED_ENTRY_KEY),
        lambda: write_report_csv(report, output_dir, REQUESTED_ENTRY_KEY),
    )
    return report
