"""Shared export helpers that overwrite previous exports but never unrelated files."""

from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, DataFrameWriter

from reelbook.files import HadoopFileSystem

# Entries other than part files that a completed or interrupted Spark write leaves behind.
_WRITE_MARKERS = ("_SUCCESS", "_temporary")


def list_existing_parts(
    fs: HadoopFileSystem, folder: str, file_format: str, also: Sequence[str] = ()
) -> list[str]:
    """List the part files of a previous export in `folder`. Raise `FileExistsError` if it contains
    anything else, apart from Spark's write markers and the names in `also`."""
    names = [name for name in fs.names(folder) if name not in (*_WRITE_MARKERS, *also)]
    for name in names:
        if not fnmatch(name, f"part-*.{file_format}"):
            raise FileExistsError(f"{folder} is not an earlier export: it holds {name}")
    return names


def safe_overwrite_writer(
    df: DataFrame, folder: str, file_format: str, also: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer after validating `folder` with `list_existing_parts`."""
    list_existing_parts(HadoopFileSystem(df.sparkSession), folder, file_format, also)
    return df.write.format(file_format).mode("overwrite")


def write_side_table(df: DataFrame, export_path: str, name: str) -> None:
    """Write `df` as the Parquet table `<export_path>_<name>`."""
    folder = f"{export_path}_{name}"
    safe_overwrite_writer(df, folder, "parquet").save(folder)
