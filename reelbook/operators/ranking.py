"""Select the top N rows per group, pruning before the shuffle so no task gets a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark plans a row number filter as a window group limit on both sides of the shuffle, so each
    input partition emits at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values in each group."""
    return first_row_per_group(df, keys, [F.desc(name) for name in order_by])
