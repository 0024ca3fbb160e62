"""Export listing and report CSVs for all stored collections and return the rows read back."""

from pyspark.sql import DataFrame, SparkSession

from reelbook.operators import metadata, reports
from reelbook.plans.steps.summary_steps import project_report
from reelbook.sources import csv_exports
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import frees_scratch, resolve_output_path


def write_listing_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the listing of every collection. Empty strings are read back as null."""
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "all_listings")
    enriched_entries = metadata.lookup_video(
        catalog["collection_items"].distinct(), catalog["videos"]
    )
    sort_cols = [*COLLECTION_KEY, "row_index"]
    listings = metadata.project_listing(
        reports.build_listing_entries(enriched_entries), *sort_cols
    )
    csv_exports.write_listing_csv(listings, output, sort_cols)
    return _read_exported_csv(listings, output, csv_exports.LISTING_DIALECT)


@frees_scratch
def write_report_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Export the report of every collection. Strings are read back trimmed, or as null if empty."""
    output = resolve_output_path(spark, output, "all_reports")
    report = project_report(spark, data_dir, load_model=load_model)
    csv_exports.write_report_csv(
        report, output, ["Source_Type", "collection_key", "item_no"]
    )
    return _read_exported_csv(report, output, csv_exports.REPORT_DIALECT)


def _read_exported_csv(exported_df: DataFrame, path: str, dialect: dict) -> DataFrame:
    reader = exported_df.sparkSession.read.schema(exported_df.schema)
    return reader.options(**dialect, multiLine=True, lineSep="\n").csv(path)
