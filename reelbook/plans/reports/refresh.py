"""Incrementally refresh the stored report of all collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators import readings, reports
from reelbook.operators.transcripts import SUMMARY_SCHEMA, summarize_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.sources.stored_tables import AppendTable, KeyedTable
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep, resolve_output_path

ENTRY_KEY = ["Source_Type", "collection_key", "item_no"]
REPORT_FIELDS = ["Title", "URL", "Duration", "Author", "Views", "Summary"]


def stored_report(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by `report_refresh`, with the report fields for each entry."""
    fields = ", ".join(f"{name} string" for name in REPORT_FIELDS)
    schema = f"Source_Type string, collection_key string, item_no bigint, {fields}"
    return KeyedTable(spark, path, schema, ENTRY_KEY)


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Merge later crawls and fetches into the stored report and return the row-level diff.

    If the report does not exist, it is first built from the stored entries and videos. Each row
    of the old or new report is returned as `inserted`, `updated`, `unchanged` or `deleted` (with
    its old values). Only changed rows are written, and only videos that are not yet in
    `<output>_summaries` are summarized.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "collection_report")
    table = stored_report(spark, output)
    summaries = AppendTable(spark, f"{output}_summaries", SUMMARY_SCHEMA)

    def build_report(entries: DataFrame, videos: DataFrame) -> DataFrame:
        reportable = reports.get_reportable_videos(entries, videos).select(*VIDEO_KEY)
        to_summarize = keep(reportable.join(summaries.read(), VIDEO_KEY, "left_anti"))
        if not to_summarize.isEmpty():
            new_summaries = summarize_videos(
                to_summarize, catalog.narrowed_to(to_summarize), load_model
            )
            summaries.append(summaries.next_commit(), new_summaries)
        enriched = reports.attach_descriptions(entries, videos, summaries.read())
        return reports.project_report(enriched, "collection_key", "item_no")

    items = catalog["collection_items"]
    videos = catalog["videos"]
    if not table.commits():
        table.upsert(0, build_report(items.distinct(), videos))

    current = build_report(
        keep(readings.get_current_entries(items, catalog["collection_crawls"])),
        keep(readings.get_current_videos(videos, catalog["video_fetches"])),
    )
    changes = keep(_compare(table.read(), current))
    if not changes.where("change != 'unchanged'").isEmpty():
        table.upsert(
            table.next_commit(),
            changes.where("change in ('inserted', 'updated')"),
            cleared=changes.where("change = 'deleted'"),
        )
    return changes


def _compare(old: DataFrame, new: DataFrame) -> DataFrame:
    before = old.select(*ENTRY_KEY, F.struct(*REPORT_FIELDS).alias("old"))
    after = new.select(*ENTRY_KEY, F.struct(*REPORT_FIELDS).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    joined = before.join(after, ENTRY_KEY, "full").withColumn(
        "fields", F.coalesce("new", "old")
    )
    return joined.select(*ENTRY_KEY, change_type.alias("change"), "fields.*")
