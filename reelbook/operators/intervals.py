"""Match time intervals of any length by longest overlap, using equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.joins import anti_join, lookup
from reelbook.settings import BLOCK_ROWS, SHUFFLE_PARTITIONS
from reelbook.workers.overlaps import best_of_each_kind
from reelbook.workspace import keep

# Log2 of the cell widths in milliseconds: about 16 seconds, then 16 times wider at each scale.
_SCALES = [14, 18, 22, 26, 30, 34, 38, 42, 46, 50, 54, 58, 62]

# Maximum number of right intervals in a cell for an all-pairs comparison.
_DENSE_CELL_THRESHOLD = 32


def find_longest_overlaps(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each `left` interval to the `right` interval with equal `keys` that overlaps it most.

    Returns the left `start_ms` and `end_ms` with `overlap_ms` and the right `id`. Ties go to the
    smallest `id`, and intervals with no overlap are omitted.

    Time is bucketed into cells at several scales. An interval's own scale is the finest at which it
    covers at most two cells. Each pair is joined at the scale of its longer interval, so a long
    track is distributed over many cells and a long interval is replicated only a few times. Dense
    cells use a sort-based search instead of enumerating all pairs.
    """
    left = _with_scale(left)
    right = _with_scale(right)
    cell_key = [*keys, "scale", "cell_no", "left_sets_scale"]
    left_cells = _explode_to_cells(left, right, keys, "left")
    right_cells = _explode_to_cells(right, left, keys, "right")
    threshold = min(_DENSE_CELL_THRESHOLD, BLOCK_ROWS.of(left))
    cell_counts = right_cells.groupBy(*cell_key).agg(F.count("*").alias("n_right"))
    dense_cells = keep(cell_counts.where(F.col("n_right") > threshold))
    pairs = lookup(
        left_cells, anti_join(right_cells, dense_cells, cell_key), cell_key
    ).select(*keys, "left", "right")
    if not dense_cells.isEmpty():
        pairs = pairs.union(
            _search_dense_cells(left_cells, right_cells, dense_cells, cell_key).select(
                *pairs.columns
            )
        )

    start = F.greatest("left.start_ms", "right.start_ms")
    end = F.least("left.end_ms", "right.end_ms")
    return (
        pairs.where(start < end)
        .groupBy(*keys, "left.start_ms", "left.end_ms")
        .agg(
            F.min_by("right.id", F.struct(start - end, "right.id")).alias("id"),
            F.max(end - start).alias("overlap_ms"),
        )
    )


def _search_dense_cells(
    left_cells: DataFrame,
    right_cells: DataFrame,
    dense_cells: DataFrame,
    cell_key: Sequence[str],
) -> DataFrame:
    """Find candidate pairs in `dense_cells`, splitting each into tiles of one block per side."""
    cell_counts = (
        left_cells.groupBy(*cell_key)
        .agg(F.count("*").alias("n_left"))
        .join(dense_cells, list(cell_key))
    )
    tile_key = [*cell_key, "left_block", "right_block"]

    def partition_by_tile(
        intervals: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        n_blocks, n_other_blocks = (
            F.ceil(F.col(f"n_{s}") / BLOCK_ROWS.of(intervals))
            for s in (side, other_side)
        )
        salted = lookup(intervals, cell_counts, cell_key).select(
            *intervals.columns,
            F.pmod(F.xxhash64(side), n_blocks).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), n_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return keep(salted).repartition(SHUFFLE_PARTITIONS.of(intervals), *tile_key)

    left_cells = partition_by_tile(left_cells, "left", "right")
    right_cells = partition_by_tile(right_cells, "right", "left")
    schema = StructType([*left_cells.schema, right_cells.schema["right"]])
    tiles = left_cells.groupBy(*tile_key).cogroup(right_cells.groupBy(*tile_key))
    return tiles.applyInArrow(best_of_each_kind, schema)


def _cell_no(time_ms: Column) -> Column:
    return F.call_function("shiftright", time_ms, F.col("scale"))


def _with_scale(intervals: DataFrame) -> DataFrame:
    """Filter to intervals with a positive duration and add their `own_scale`."""
    duration = F.try_subtract("end_ms", "start_ms")
    candidate_scales = (F.when(duration <= 1 << scale, scale) for scale in _SCALES)
    non_empty = intervals.where("start_ms < end_ms")
    return non_empty.withColumn(
        "own_scale", F.coalesce(*candidate_scales, F.lit(_SCALES[-1]))
    )


def _explode_to_cells(
    intervals: DataFrame, other: DataFrame, keys: Sequence[str], side: str
) -> DataFrame:
    """Explode each interval into its cells at its own scale and every coarser scale in `other`."""
    other_scales = other.groupBy(*keys).agg(
        F.collect_set("own_scale").alias("other_scales")
    )
    own_scale = F.col("own_scale")
    is_left = side == "left"

    def build_level(scale: Column, left_sets_scale: bool) -> Column:
        return F.struct(
            scale.alias("scale"), F.lit(left_sets_scale).alias("left_sets_scale")
        )

    # When scales are equal, the left interval sets the scale so the pair is not joined twice.
    coarser_scales = F.filter(
        "other_scales",
        lambda scale: scale > own_scale if is_left else scale >= own_scale,
    )
    levels = F.array_append(
        F.transform(coarser_scales, lambda scale: build_level(scale, not is_left)),
        build_level(own_scale, is_left),
    )
    payload = F.struct(
        *(name for name in intervals.columns if name not in (*keys, "own_scale"))
    )
    scaled = lookup(intervals, other_scales, keys).select(
        *keys, payload.alias(side), F.inline(levels)
    )
    cell_range = F.sequence(
        _cell_no(F.col(f"{side}.start_ms")), _cell_no(F.col(f"{side}.end_ms") - 1)
    )
    return keep(scaled.withColumn("cell_no", F.explode(cell_range)))
