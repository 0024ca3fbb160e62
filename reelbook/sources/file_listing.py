"""Distributed file listing that avoids the per-file driver state of Spark's built-in readers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.files import HadoopFileSystem
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.workers.stored_files import list_folders
from reelbook.workspace import materialize_with_count


def list_files(spark: SparkSession, folder: str, dated: bool = False) -> DataFrame:
    """Recursively list `folder`, returning each file's relative path (`file`), size (`length`) and,
    if `dated` is set, modification time (`modified_ns`).

    The tree is traversed breadth-first, with each level's folders distributed across tasks. The
    driver only receives the folder count for the next level. Names starting with a dot and the
    `_temporary` folders of incomplete writes are skipped. Each folder is listed by a single task,
    so very large folders should be split into subfolders.
    """
    fs = HadoopFileSystem(spark)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    list_entries = partial(list_folders, fs.uri(folder))
    is_folder = F.isnull("length")
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("file"))
    n_folders = 1
    levels = []
    while n_folders:
        partitioned = folders.repartition(
            min(n_folders, SHUFFLE_PARTITIONS.of(folders))
        )
        entries = partitioned.mapInArrow(
            list_entries, "file string, length long, modified_ns long"
        )
        entries, n_folders = materialize_with_count(entries, is_folder)
        levels.append(entries.where(~is_folder))
        folders = entries.where(is_folder).select("file")
    listing = reduce(DataFrame.union, levels)
    return listing if dated else listing.drop("modified_ns")
