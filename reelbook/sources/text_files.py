"""Read plain text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.workspace import keep

_SPLIT_KEY = ["file", "first_byte"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or a directory of them into `line_no` and `line` columns.

    Lines, including empty ones, are numbered from 1 across files in file name order. Each input
    split is numbered independently, so only the per-split counts need a global sort.
    Like all Spark readers, this decompresses files and skips those whose names start with `_`
    or `.`.
    """
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines_df = keep(
        spark.read.text(path).select(
            file_path.alias("file"),
            F.col("_metadata.file_block_start").alias("first_byte"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    splits_df = (
        Sequences.by_range(splits_df, [], _SPLIT_KEY)
        .scan(n_before=sum_before(F.col("size")))
        .rows
    )
    joined_df = lookup(lines_df, keep(splits_df), _SPLIT_KEY)
    return joined_df.selectExpr("n_before + place - first + 1 as line_no", "line")
