"""Export listings and reports as CSV. Each export overwrites the previous one."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from reelbook.files import HadoopFileSystem
from reelbook.sources.exports import (
    list_existing_parts,
    safe_overwrite_writer,
    write_side_table,
)
from reelbook.workers.file_parts import join_tables

# Export columns, in output order.
LISTING_COLUMNS = ["Title", "URL", "Duration", "Author"]
REPORT_COLUMNS = [
    "Title",
    "URL",
    "Duration",
    "Author",
    "Views",
    "Source_Type",
    "Summary",
]

# Listings double quotes, keep surrounding whitespace and write nulls and empty strings identically.
LISTING_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reports escape quotes with a backslash, trim whitespace and write empty strings as "".
REPORT_DIALECT = {"header": True}

_SINGLE_PART_FILE = "part-00000.csv"


def write_listing_file(listing: DataFrame, path: str) -> None:
    """Write one collection's listing to the single file `path`, with an unnamed index column first.

    The file is staged next to its destination and then renamed, so readers see either the previous
    listing or the new one, never a partial file.
    """
    fs = HadoopFileSystem(listing.sparkSession)
    if fs.is_folder(path):
        raise IsADirectoryError(
            f"The listing needs a file name, but {path} is a folder"
        )
    df = listing.orderBy("row_index").select("row_index", *LISTING_COLUMNS)
    with _stage_single_csv(
        df.toDF("", *LISTING_COLUMNS), LISTING_DIALECT, beside=path
    ) as staged_path:
        fs.publish(staged_path, path)


def write_report_file(report: DataFrame, folder: str) -> None:
    """Overwrite `folder` with a single file containing one collection's report in entry order.

    As with listings, an existing single-file report stays intact until the rename replaces it.
    """
    fs = HadoopFileSystem(report.sparkSession)
    old_parts = list_existing_parts(fs, folder, "csv")
    df = report.orderBy("item_no").select(*REPORT_COLUMNS)
    with _stage_single_csv(df, REPORT_DIALECT, beside=folder) as staged_path:
        if len(old_parts) > 1:
            write_report_csv(df.limit(0), folder, REPORT_COLUMNS)
            old_parts = list_existing_parts(fs, folder, "csv")
        fs.publish(
            staged_path, f"{folder}/{old_parts[0] if old_parts else _SINGLE_PART_FILE}"
        )
    if not fs.exists(f"{folder}/_SUCCESS"):
        fs.touch(f"{folder}/_SUCCESS")


def write_listing_csv(
    listings: DataFrame, folder: str, sort_columns: Sequence[str]
) -> None:
    """Overwrite `folder` with multiple listings, written in parallel and sorted per partition."""
    df = listings.sortWithinPartitions(*sort_columns)
    safe_overwrite_writer(df, folder, "csv").options(**LISTING_DIALECT).save(folder)


def write_report_csv(
    reports: DataFrame, folder: str, sort_columns: Sequence[str]
) -> None:
    """Overwrite `folder` with multiple reports, written in parallel and sorted per partition."""
    df = reports.sortWithinPartitions(*sort_columns)
    safe_overwrite_writer(df, folder, "csv").options(**REPORT_DIALECT).save(folder)


def write_export_errors(errors: DataFrame, export_path: str) -> None:
    """Write the records excluded from an export to the Parquet table `<export_path>_errors`."""
    write_side_table(errors, export_path, "errors")


@contextmanager
def _stage_single_csv(ordered: DataFrame, dialect: dict, beside: str) -> Iterator[str]:
    """Stage `ordered` as one CSV file in a temporary folder next to `beside` and yield its path.

    Row ranges are sorted and formatted in parallel. If that produces multiple part files, a single
    additional task concatenates them.
    """
    spark = ordered.sparkSession
    fs = HadoopFileSystem(ordered.sparkSession)
    with fs.new_temporary_folder(fs.split(beside)[0], "_export-") as staging:
        ordered.write.options(**dialect).csv(f"{staging}/parts", compression="none")
        names = sorted(list_existing_parts(fs, f"{staging}/parts", "csv"), key=len)
        output_file, *other_parts = parts = [f"parts/{name}" for name in names]
        if other_parts:
            concat_parts = partial(join_tables, fs.uri(staging), parts)
            schema = "part string, n_bytes bigint, content_sha256 string"
            output_file = (
                spark.range(0, 1, 1, 1).mapInArrow(concat_parts, schema).first().part
            )
        yield f"{staging}/{output_file}"
