"""Skew-tolerant running totals, row numbering and lag/lead for groups of any size.

A standard window sends an entire group to one task. This module splits each group into ordered
blocks instead. Each block is aggregated to one row, a small window over those rows computes the
carry-in from the other blocks, and the row-level window spans only a single block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.functions.text import collect_in_order
from reelbook.settings import BLOCK_ROWS
from reelbook.workspace import keep

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `value` over a window's preceding rows, or following rows if `looks_ahead`."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, yielding 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows, yielding a contiguous 0-based index."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` over the preceding rows.

    For a struct that starts with the ordering columns, this is the nearest preceding value.
    """
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null `value` over the following rows. Counterpart of `max_before`."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null `keys` and sorted ascending by `order`, which must have no ties."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], position_col: str, spacing: int = 1
    ) -> "Sequences":
        """Order by an integer column that is unique per group and increments by about `spacing`."""
        block_id = quotient(F.col(position_col), BLOCK_ROWS.of(df) * spacing)
        return cls(df.withColumn(_BLOCK, block_id), keys, [position_col])

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Order by arbitrary columns with any distribution. Empty `keys` gives a global ordering.

        Each range partition becomes a block. Partition bounds are sampled, so the rows are
        materialized with their block ID to keep subsequent reads consistent.
        """
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            keep(partitioned.withColumn(_BLOCK, F.spark_partition_id())), keys, order_by
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added by `scan`, without the internal block ID."""
        return self.blocked.drop(_BLOCK)

    def scan(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add one column per running aggregate, named after its keyword."""
        block_keys = [*self.keys, _BLOCK]
        # Apply the join's not-null filters up front so both branches reuse upstream shuffles.
        df = self.blocked.where(
            " and ".join(f"{name} is not null" for name in block_keys)
        )
        block_aggs, carry_cols, result_cols = [], {}, {}
        for name, agg in aggregates.items():
            block_aggs.append(agg.aggregate(agg.value).alias(name))
            carry_cols[name] = agg.over(F.col(name), self.keys, [_BLOCK])
            result_cols[name] = agg.merge(
                F.col(name), agg.over(agg.value, block_keys, self.order)
            )

        # Most groups fit in a single block and have no carry-in, so this table is small.
        carry_in = df.groupBy(*block_keys).agg(*block_aggs).withColumns(carry_cols)
        carry_in = carry_in.dropna(how="all", subset=list(aggregates))
        result = df.join(carry_in, block_keys, "left").withColumns(result_cols)
        return replace(self, blocked=result.select(*df.columns, *aggregates))


def rechunk_arrays(
    passages: DataFrame, key: str, array_col: str, chunk_size: Column | int
) -> DataFrame:
    """Split each key's `array_col` values, concatenated in `passage_no` order, into arrays of
    `chunk_size` elements with a 0-based `strip_no`. Only a key's last chunk may be shorter.

    If `chunk_size` is a column, it must be constant within each key.
    """
    length = F.size(array_col)
    offset = F.col("offset")
    chunk_no = F.col("strip_no")
    with_size = passages.select(
        key, "passage_no", array_col, F.lit(chunk_size).alias("size")
    )
    non_empty = keep(with_size).where(length > 0)
    chunk_size = F.col("size")
    with_offsets = Sequences.by_position(non_empty, [key], "passage_no").scan(
        offset=sum_before(length)
    )
    chunk_range = F.sequence(
        quotient(offset, chunk_size), quotient(offset + length - 1, chunk_size)
    )

    start = F.greatest(chunk_no * chunk_size - offset, F.lit(0))
    stop = F.least((chunk_no + 1) * chunk_size - offset, length)
    array_slice = F.slice(array_col, start + 1, stop - start)
    chunks = with_offsets.rows.withColumn("strip_no", F.explode(chunk_range)).groupBy(
        key, "strip_no"
    )
    return chunks.agg(F.flatten(collect_in_order(array_slice, offset)).alias(array_col))
