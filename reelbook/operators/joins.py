"""Equi-joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.settings import (
    BLOCK_ROWS,
    BROADCAST_VALUES,
    SHUFFLE_PARTITIONS,
    TILE_ROWS,
)
from reelbook.workspace import keep, materialize_with_count

# Limits on the number of salted keys to broadcast and on the salts per key. Adaptive query
# execution (AQE) splits any partitions that are still too large.
_MAX_SALTED_KEYS = 1000
_MAX_SALTS = 10_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is 2% at ten million keys.
_BLOOM_FILTER_WORDS = 2**21

# Keys whose join output is smaller than this fraction of a tile are not tiled.
_TILING_THRESHOLD = 1 / 16


def null_safe(key: str) -> Column:
    """Wrap a nullable key so that nulls match each other in an equi-join."""
    return F.struct(F.col(key).alias("value"))


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` with few rows per key.

    AQE splits a hot key only if the join has its own shuffles, but Spark shares them with an
    adjacent aggregation or join on the same keys. Adding the keys' hash as an extra join key
    prevents that sharing. A small lookup table is still broadcast automatically based on its size.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted left `lookup`, for a narrow `df` joined to wide rows in `lookup_df`.

    AQE detects skew from input bytes, so it splits such keys late or not at all. This finds the
    hottest keys first, salts them across tasks and replicates their lookup rows for each salt.
    """
    n_salts = F.least(F.ceil(F.col("count") / BLOCK_ROWS.of(df)), F.lit(_MAX_SALTS))
    key_counts = df.groupBy(*keys).count().where(n_salts > 1)
    hot_keys = key_counts.orderBy(F.desc("count"), *keys).limit(_MAX_SALTED_KEYS)
    hot_keys = F.broadcast(hot_keys.select(*keys, n_salts.alias("_salt_count")))

    salted = df.join(hot_keys, list(keys), "left").select(
        *df.columns, _assign_salt("_salt", df)
    )
    replicated = lookup_df.join(hot_keys, list(keys), "left").select(
        *lookup_df.columns, _explode_salts("_salt")
    )
    return lookup(salted, replicated, [*keys, "_salt"], "left").drop("_salt")


def lookup_with_hot_key_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Run an inner `lookup` on heavily skewed keys, such as words. `lookup_df` has one row per key.

    A bounded number of the top keys by `frequency_col` is broadcast. Most rows of `df` therefore
    keep their partition and order, and only those with rarer keys are shuffled.
    """
    lookup_df, n_keys = materialize_with_count(lookup_df)
    max_broadcast_keys = BROADCAST_VALUES.of(lookup_df) // len(lookup_df.columns)
    if n_keys <= max_broadcast_keys:
        return df.join(F.broadcast(lookup_df), list(keys))
    hot_lookup = F.broadcast(
        keep(lookup_df.orderBy(F.desc(frequency_col), *keys).limit(max_broadcast_keys))
    )
    unmatched = df.join(hot_lookup, list(keys), "left_anti")
    return df.join(hot_lookup, list(keys)).unionByName(
        lookup(unmatched, lookup_df, keys)
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs in `other`. Keys may be skewed on both sides."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not occur in `other`. Keys may be skewed on both sides."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs in `other`, plus some false positives, without shuffling `df`.

    Use this before an exact join to avoid shuffling unneeded text or audio. Only a Bloom filter is
    broadcast, and its size is bounded regardless of the number of keys.
    """
    return _bloom_join(df, other, keys, "left_semi")


def bloom_rejected_rows(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows `bloom_prefilter` drops. Their keys are guaranteed not to occur in `other`."""
    return _bloom_join(df, other, keys, "left_anti")


def _bloom_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_no = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    # `shiftleft` uses only the lowest six bits of the shift amount.
    shifts = (
        F.shiftrightunsigned(key_hash, offset).cast("int") for offset in (40, 46, 52)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, shift) for shift in shifts),
    )
    bloom_filter = other.groupBy(word_no.alias("_word_no")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_no == F.col("_word_no")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), may_match, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_source: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames where a key may have many rows on both sides.

    Such keys produce huge output from little input, which AQE does not detect. Keys with many pairs
    are therefore salted into a grid of tiles: each left row is replicated across one grid row and
    each right row across one grid column, so every pair is joined in exactly one tile.

    Both sides are scanned first to count their keys. If `right` is expensive to compute, pass its
    cheaper upstream DataFrame as `right_source`. The counts affect only the tiling, not the result.
    """
    return plan_many_to_many_join(
        left, right if right_source is None else right_source, keys
    )(right)


def plan_many_to_many_join(
    left: DataFrame, right_source: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Eagerly count keys for a `many_to_many_join` and return a function that joins a right side."""
    grids, n_grids = materialize_with_count(
        _compute_salt_grids(left, right_source, keys)
    )
    return (
        partial(_join_tiles, grids, keys, left)
        if n_grids
        else partial(left.join, on=list(keys))
    )


def _join_tiles(
    grids: DataFrame, keys: Sequence[str], left: DataFrame, right: DataFrame
) -> DataFrame:
    tile_key = [*keys, "_row", "_column"]

    def partition_by_tile(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grids = lookup(df, grids, keys, "left")
        salted = with_grids.select(
            *df.columns, _assign_salt(salt_axis, df), _explode_salts(replica_axis)
        )
        # An explicit partition count stops AQE from coalescing tiles based on their small input.
        return salted.repartition(SHUFFLE_PARTITIONS.of(df), *tile_key)

    left_tiles = partition_by_tile(left, "_row", "_column").hint("merge")
    return left_tiles.join(partition_by_tile(right, "_column", "_row"), tile_key).drop(
        "_row", "_column"
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the number of grid rows and columns for each key large enough to need tiling."""
    tile_rows = TILE_ROWS.of(left)
    tagged_keys = left.selectExpr(*keys, "1 as _left", "0 as _right").union(
        right.selectExpr(*keys, "0", "1")
    )
    n_left, n_right = F.sum("_left"), F.sum("_right")
    grids = tagged_keys.groupBy(*keys).agg(
        F.ceil(n_left / tile_rows).alias("_row_count"),
        F.ceil(n_right / tile_rows).alias("_column_count"),
        ((n_left / tile_rows) * (n_right / tile_rows)).alias("_full_tiles"),
    )
    needs_tiling = (F.col("_full_tiles") >= _TILING_THRESHOLD) & F.expr(
        "_row_count * _column_count > 1"
    )
    return grids.where(needs_tiling).drop("_full_tiles")


def _assign_salt(axis: str, df: DataFrame) -> Column:
    """Assign one of the key's `<axis>_count` salts by row hash, so retries are deterministic."""
    return F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce({axis}_count, 1)")).alias(
        axis
    )


def _explode_salts(axis: str) -> Column:
    """Generate a row for each of the key's `<axis>_count` salts. A null count defaults to 1."""
    return F.expr(f"explode(sequence(0, coalesce({axis}_count, 1) - 1))").alias(axis)
