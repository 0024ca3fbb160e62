"""Exact edit distance between pairs of term sequences of any length.

Both sequences are split into chunks, which divides their distance matrix into tiles. A tile depends
only on the borders of the tiles above it and to its left, so each anti-diagonal is computed in one
parallel iteration over all pairs. A typical pair fits in one tile and needs only one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.sequences import rechunk_arrays
from reelbook.settings import SHUFFLE_PARTITIONS, STRIP_TERMS
from reelbook.workers.edit_distance import solve_batches
from reelbook.workspace import keep

# Maximum tile height as a multiple of the default height. Bounds memory use per tile.
_MAX_STRETCH_FACTOR = 16

_TILE_KEY = ["pair", "row", "column"]
_SOLVED_SCHEMA = (
    "pair string, row bigint, column bigint, bottom binary, right binary, rise bigint"
)


def edit_distances(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return `n_source`, `n_target` and the distance `edits` for each `key` with a non-empty source.

    Both inputs have a string `key`, a `passage_no` and an array of `terms`. A key missing from
    `target` is treated as an empty sequence.
    """
    chunk_size = STRIP_TERMS.of(source)
    target_chunks = keep(rechunk_arrays(target, key, "terms", chunk_size)).toDF(
        "pair", "column", "across"
    )
    widths = target_chunks.groupBy("pair").agg(
        F.sum(F.size("across")).alias("width"), F.max("column")
    )
    # Make narrow tiles taller to avoid many tiny iterations for a long source and a short target.
    stretch_factor = F.least(
        F.ceil(chunk_size / F.col("width")), F.lit(_MAX_STRETCH_FACTOR)
    )
    source = lookup(source, widths.withColumnRenamed("pair", key), [key], "left")
    source_chunks = keep(
        rechunk_arrays(source, key, "terms", chunk_size * stretch_factor)
    ).toDF("pair", "row", "down")
    heights = source_chunks.groupBy("pair").agg(F.sum(F.size("down")), F.max("row"))
    shapes = heights.join(widths, "pair", "left")
    shapes = keep(shapes.toDF("pair", "n_source", "row", "n_target", "column"))

    first_tiles = source_chunks.where("row = 0").join(
        target_chunks.where("column = 0"), "pair"
    )
    diagonals = [
        _solve_tiles(
            first_tiles.selectExpr("*", "binary(null) as top", "binary(null) as left")
        )
    ]
    last_diagonal = shapes.selectExpr("max(row + column)").first()[0]
    if last_diagonal:
        large_pairs = shapes.where("row + column > 0")
        source_chunks, target_chunks = (
            keep(df.join(large_pairs, "pair", "left_semi"))
            for df in (source_chunks, target_chunks)
        )
        for _ in range(last_diagonal):
            next_tiles = _propagate_borders(diagonals[-1])
            tiles = next_tiles.join(source_chunks, ["pair", "row"]).join(
                target_chunks, ["pair", "column"]
            )
            diagonals.append(_solve_tiles(tiles))

    # The bottom-right cell equals the first cell of the last row plus that row's deltas (`rise`).
    tile_rows = reduce(DataFrame.union, diagonals).groupBy("pair", "row")
    return shapes.join(
        tile_rows.agg(F.sum("rise").alias("rise")), ["pair", "row"], "left"
    ).select(
        F.col("pair").alias(key),
        "n_source",
        F.zeroifnull("n_target").alias("n_target"),
        (F.col("n_source") + F.zeroifnull("rise")).alias("edits"),
    )


def _solve_tiles(tiles: DataFrame) -> DataFrame:
    inputs = tiles.select(*_TILE_KEY, "down", "across", "top", "left")
    repartitioned = inputs.repartition(SHUFFLE_PARTITIONS.of(tiles), *_TILE_KEY)
    return keep(repartitioned.mapInArrow(solve_batches, _SOLVED_SCHEMA))


def _propagate_borders(solved_tiles: DataFrame) -> DataFrame:
    """Return the tiles below and to the right of `solved_tiles`, with `top` and `left` borders."""
    top_borders = solved_tiles.selectExpr(
        "pair", "row + 1 as row", "column", "bottom as top", "null as left"
    )
    left_borders = solved_tiles.selectExpr("pair", "row", "column + 1", "null", "right")
    border_aggs = (F.max(side).alias(side) for side in ("top", "left"))
    return top_borders.union(left_borders).groupBy(*_TILE_KEY).agg(*border_aggs)
