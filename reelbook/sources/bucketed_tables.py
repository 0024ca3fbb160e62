"""Bucketed storage for landed tables, so that a lookup shuffles only the requested keys.

Plain bucketing would put a live broadcast or a huge playlist into one task. Skewed keys are
therefore salted: the salt value is called the *lane*, and the table is bucketed by the *slot*, a
salted key column combining key and lane. The small `_lanes` table lists keys with multiple lanes.

Data files are immutable. Each update appends a numbered version, which becomes visible only once
committed. When a row is updated or deleted, the new version contains all remaining rows of its
slot, and the small `_replaced` table marks the slot's earlier rows as superseded.

The bucket count is stored in the table folder, so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelbook.files import HadoopFileSystem
from reelbook.operators.joins import anti_join, lookup, bloom_prefilter
from reelbook.settings import BLOCK_ROWS, SHUFFLE_PARTITIONS
from reelbook.sources.stored_tables import CommittedTable
from reelbook.workspace import keep, materialize_with_count, materialize_with_metric

_SLOT = "_slot"
_VERSION = "_version"
_IDENTITY = "_identity"

# A slot and the earliest version in which its rows are still valid.
_REPLACED_SCHEMA = f"{_SLOT} string, _since bigint"

# Commit note for a version that replaces slots.
_REPLACES = "replaces"

# Lanes are hashed to buckets, so an even distribution needs several lanes per bucket.
_MAX_LANES_PER_BUCKET = 8

# Maximum number of slots to push down as an IN filter for bucket and row group pruning.
_MOST_NAMED_SLOTS = 1000

# Approximate number of rows that a diff task can hold in memory.
_ROWS_PER_DIFF_TASK = 500_000


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table at `path`, bucketed by `key` into `n_buckets` buckets.

    An instance is pinned to the version it first reads. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    n_buckets: int

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> "BucketedTable | None":
        """Return the bucketed table at `path`, or None if there isn't one."""
        fs = HadoopFileSystem(spark)
        markers = fs.names(f"{path}/_buckets") if fs.is_folder(path) else []
        return cls(spark, path, schema, key, int(markers[0])) if markers else None

    @classmethod
    def to_write(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        n_buckets: int | None,
    ) -> "BucketedTable":
        """Open a new or existing table for writing. Without `n_buckets`, an existing table keeps
        its bucket count and a new table gets one bucket per shuffle partition."""
        existing = None if n_buckets else cls.at(spark, path, schema, key)
        n_buckets = n_buckets or SHUFFLE_PARTITIONS.of(spark.range(0))
        return existing or cls(spark, path, schema, key, n_buckets)

    def fill(self, df: DataFrame, secondary_key: Sequence[str]) -> DataFrame:
        """Sync the table to match `df`, writing only the differences. Rows are deduplicated on
        the table key plus the `secondary_key` columns.

        Returns those columns for each changed row, with a `change` of `inserted`, `updated` or
        `deleted`. Keys that grow get more lanes. An interrupted write leaves the table unchanged.
        """
        self._claim()
        df = df.to(StructType.fromDDL(self.schema))
        unique_key = [*self.key, *secondary_key]
        snapshot = replace(self)
        if not self.is_written():
            self._widen_lanes(df, secondary_key)
            self._add_version(df, secondary_key)
            return snapshot.read().select(
                *unique_key, F.lit("inserted").alias("change")
            )

        counts = F.struct(F.count("*"), F.count(_SLOT))
        changes, (n_changes, n_stale) = materialize_with_metric(
            snapshot._compare(df, unique_key), counts
        )
        if n_changes:
            row_id = F.struct(*unique_key).alias(_IDENTITY)
            candidates = bloom_prefilter(df.select("*", row_id), changes, [_IDENTITY])
            to_write = lookup(candidates, changes, [_IDENTITY], "left_semi")
            stale_slots = (
                keep(changes.select(_SLOT).dropna().distinct()) if n_stale else None
            )
            if n_stale and secondary_key:
                slot_rows = snapshot._in_slots(stale_slots).select("*", row_id)
                to_write = to_write.unionByName(
                    anti_join(slot_rows, changes, [_IDENTITY])
                )
            self._widen_lanes(df, secondary_key)
            self._add_version(to_write.select(*df.columns), secondary_key, stale_slots)
        return changes.select(f"{_IDENTITY}.*", "change")

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` into a table that has one row per key. Existing rows are not read, and `df`
        is evaluated only once."""
        self._claim()
        df = df.to(StructType.fromDDL(self.schema))
        if self.is_written():
            df = keep(df)
            self._add_version(df, [], df.select(self._slot(F.lit(0))))
        else:
            self._widen_lanes(df, [])
            self._add_version(df, [])

    def is_written(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._log.commits())

    def is_outdated(self) -> bool:
        """Return whether a version has been committed since this instance first read the table."""
        return self._versions != self._log.notes()

    def read(self) -> DataFrame:
        """Read all current rows without shuffling them."""
        return self._declared(self._current())

    def having(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys_df`, using one hash join task per bucket. The table
        is neither shuffled nor sorted, regardless of the number of keys."""
        keys = keys_df.select(*self.key).dropna().distinct()
        all_lanes = F.expr("explode(sequence(0, coalesce(n_lanes, 1) - 1))")
        salted_keys = keys.join(self._lanes(), list(self.key), "left").withColumn(
            "lane", all_lanes
        )
        return self._in_slots(salted_keys.select(self._slot(F.col("lane"))))

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream the current rows, followed by all rows written by later versions. Unchanged rows
        are emitted again if they share a slot with a changed row."""
        df = (
            reader.schema(self._stored_schema)
            .parquet(self.path)
            .where(~self._is_abandoned())
        )
        if self._replaced is not None:
            replaced_slots = self._replaced.toDF("_listed", "_since")
            df = df.join(replaced_slots, _is_superseded(), "left_anti")
        return self._declared(df)

    def _claim(self) -> None:
        """Write the bucket count marker for a new table. Raise if the path exists without it."""
        fs = HadoopFileSystem(self.spark)
        marker = f"{self.path}/_buckets/{self.n_buckets}"
        if not fs.exists(marker):
            if fs.exists(self.path):
                raise FileExistsError(
                    f"{self.path} is not a table of {self.n_buckets} buckets"
                )
            fs.touch(marker)

    def _current(self) -> DataFrame:
        if self._replaced is None:
            return self._rows
        return self._rows.join(
            self._spread(self._replaced), _is_superseded(), "left_anti"
        )

    def _in_slots(self, slots: DataFrame) -> DataFrame:
        if self._replaced is None:
            slots = slots.withColumn("_since", F.lit(0))
        else:
            slots = slots.join(self._replaced, _SLOT, "left").fillna({"_since": 0})
        slots, n_slots = materialize_with_count(slots)

        df = self._rows
        if n_slots <= _MOST_NAMED_SLOTS:
            df = df.where(F.col(_SLOT).isin([slot for slot, _ in slots.collect()]))
        join_condition = F.expr(f"{_SLOT} = _listed and {_VERSION} >= _since")
        return self._declared(df.join(self._spread(slots), join_condition, "left_semi"))

    def _spread(self, slots: DataFrame) -> DataFrame:
        """Co-partition `slots` with the table's buckets, as columns `_listed` and `_since`."""
        renamed = slots.toDF("_listed", "_since")
        return renamed.repartition(self.n_buckets, "_listed").hint("shuffle_hash")

    def _compare(self, df: DataFrame, unique_key: Sequence[str]) -> DataFrame:
        """Diff `df` against the table, returning the unique key, stored slot and `change` of each
        differing row. Only a checksum of the other columns is shuffled.

        The checksum and lane are numeric, so Spark can aggregate them without sorting. The two
        sides only match up after the shuffle, so map-side aggregation is skipped.
        """
        checksum = _checksum(df.columns)
        lane = F.btrim(F.substring_index(_SLOT, ":", -1), F.lit("}")).cast("long")
        new = df.select(*unique_key, checksum.alias("_new"))
        old = self._current().select(
            *unique_key, checksum.alias("_old"), lane.alias("_lane")
        )
        combined = new.unionByName(old, allowMissingColumns=True)
        n_partitions = max(SHUFFLE_PARTITIONS.of(df), df.count() // _ROWS_PER_DIFF_TASK)
        paired = combined.repartition(n_partitions, *unique_key).groupBy(*unique_key)
        paired = paired.agg(
            *(F.min(name).alias(name) for name in ("_new", "_old", "_lane"))
        )
        change = (
            F.when(F.isnull("_old"), "inserted")
            .when(F.isnull("_new"), "deleted")
            .otherwise("updated")
        )
        changed = paired.where("_new is distinct from _old")
        slot = F.when(F.isnotnull("_lane"), self._slot(F.col("_lane"))).alias(_SLOT)
        return changed.select(
            F.struct(*unique_key).alias(_IDENTITY), slot, change.alias("change")
        )

    def _widen_lanes(self, df: DataFrame, secondary_key: Sequence[str]) -> None:
        # Without a secondary key there is one row per key, so skip the count.
        df = df if secondary_key else df.limit(0)
        max_lanes = F.lit(_MAX_LANES_PER_BUCKET * self.n_buckets)
        n_lanes = F.least(F.ceil(F.count("*") / BLOCK_ROWS.of(df)), max_lanes).alias(
            "n_lanes"
        )
        skewed_keys = df.groupBy(*self.key).agg(n_lanes).where("n_lanes > 1")
        skewed_keys.write.mode("append").parquet(f"{self.path}/_lanes/keys")

    def _add_version(
        self,
        df: DataFrame,
        secondary_key: Sequence[str],
        stale_slots: DataFrame | None = None,
    ) -> None:
        """Commit `df` as a new version that supersedes `stale_slots`. The version number is
        reserved first, so files from an interrupted write belong to a never-committed version.
        """
        fs = HadoopFileSystem(self.spark)
        version = len(fs.names(f"{self.path}/_begun"))
        fs.touch(f"{self.path}/_begun/{version}")
        version_col = F.lit(version).cast("long")

        lane = F.pmod(
            F.xxhash64(*self.key, *secondary_key), F.expr("coalesce(n_lanes, 1)")
        )
        salted = lookup(df, self._lanes(), self.key, "left")
        salted = salted.select(*df.columns, self._slot(lane))
        # Spark uses the same hash for partitioning and bucketing, so each task writes one file.
        bucketed = salted.repartition(self.n_buckets, _SLOT)
        # Spark sorts fastest when the 8-byte sort prefix differs, but all slots start with the key
        # name. Use the characters after that name as the prefix, which gives the same order.
        prefix = F.substring(_SLOT, len(f'{{"{self.key[0]}":') + 1, 8)
        bucketed = bucketed.withColumn("_lead", prefix).dropDuplicates(
            ["_lead", _SLOT, *secondary_key]
        )
        bucketed = bucketed.drop("_lead")
        writer = bucketed.withColumn(_VERSION, version_col).write.bucketBy(
            self.n_buckets, _SLOT
        )
        with self._registered() as table_name:
            writer.sortBy(_SLOT).saveAsTable(
                table_name, format="parquet", mode="append"
            )

        if stale_slots is not None:
            stale_slots.withColumn("_since", version_col).write.parquet(
                f"{self.path}/_replaced/{version}"
            )
        self._log.record(version, "" if stale_slots is None else _REPLACES)

    @property
    def _log(self) -> CommittedTable:
        return CommittedTable(self.spark, self.path, self.schema)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {_SLOT} string, {_VERSION} bigint"

    @cached_property
    def _versions(self) -> dict[int, str]:
        if versions := self._log.notes():
            return versions
        raise FileNotFoundError(f"{self.path} is a copy that was never finished")

    @cached_property
    def _rows(self) -> DataFrame:
        """Rows from all committed versions. Files are listed once, after reading the commit log."""
        is_committed = (F.col(_VERSION) <= max(self._versions)) & ~self._is_abandoned()
        with self._registered() as table_name:
            return self.spark.table(table_name).where(is_committed)

    @cached_property
    def _replaced(self) -> DataFrame | None:
        versions = [
            version for version, note in self._versions.items() if note == _REPLACES
        ]
        if not versions:
            return None
        folders = (f"{self.path}/_replaced/{version}" for version in versions)
        slots = self.spark.read.schema(_REPLACED_SCHEMA).parquet(*folders)
        return slots.groupBy(_SLOT).agg(F.max("_since").alias("_since"))

    def _is_abandoned(self) -> Column:
        return F.col(_VERSION).isin(
            set(range(max(self._versions))) - self._versions.keys()
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        """Drop internal columns and re-alias the rest to avoid ambiguous self-joins."""
        projected = df.drop(_SLOT, _VERSION)
        return projected.toDF(*projected.columns)

    def _lanes(self) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, n_lanes bigint")
        lanes = reader.parquet(f"{self.path}/_lanes/keys").groupBy(*self.key)
        return lanes.agg(F.max("n_lanes").alias("n_lanes"))

    def _slot(self, lane: Column) -> Column:
        return F.to_json(F.struct(*self.key, lane.alias("lane"))).alias(_SLOT)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        """Register the table under a temporary name, since Spark only supports bucketing through
        its catalog. The table is external, so dropping it leaves the files intact."""
        table_name = f"reelbook_{uuid.uuid4().hex}"
        location = (
            HadoopFileSystem(self.spark)
            .qualified(self.path)
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self._stored_schema}) USING parquet"
            f" CLUSTERED BY ({_SLOT}) SORTED BY ({_SLOT}) INTO {self.n_buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _is_superseded() -> Column:
    return F.expr(f"{_SLOT} = _listed and {_VERSION} < _since")


def _checksum(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. Null flags are included because `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
