"""Mutable Parquet tables, for clusters without a table format that supports MERGE.

Each change is a numbered *commit*: a directory of changed rows, published by an empty marker
file. Commits are atomic and idempotent: an already recorded commit is skipped, and an interrupted
one is overwritten on retry. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.files import HadoopFileSystem
from reelbook.operators.joins import semi_join, anti_join, lookup, bloom_prefilter

# Partition column that Spark derives from the commit directory names.
COMMIT = "commit"

# Marks a commit that contains the full table, so readers can skip earlier commits.
SNAPSHOT = "snapshot"

# Tombstone flag: true in rows that only delete their key's earlier rows, null otherwise.
CLEARED = "_cleared"


class CommittedTable:
    """Base class that manages the commits and commit markers under `path`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._files = HadoopFileSystem(spark)

    def notes(self) -> dict[int, str]:
        """Return each recorded commit's note, keyed by commit id in ascending order."""
        markers = (
            name.partition(".") for name in self._files.names(f"{self.path}/_commits")
        )
        return {int(commit_id): note for commit_id, _, note in markers}

    def commits(self) -> list[int]:
        """Return the recorded commit ids in ascending order."""
        return list(self.notes())

    def next_commit(self) -> int:
        """Return the next commit id, which is 0 for a new table."""
        return max(self.commits(), default=-1) + 1

    def folder(self, commit_id: int) -> str:
        """Return a commit's data directory."""
        return f"{self.path}/{COMMIT}={commit_id}"

    def write(
        self, commit_id: int, df: DataFrame, partitions: Sequence[str] = ()
    ) -> None:
        """Write the data for a commit that has not been recorded yet."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partitions).parquet(self.folder(commit_id))

    def record(self, commit_id: int, note: str = "") -> None:
        """Publish a written commit by creating its marker file."""
        self._files.touch(
            f"{self._marker(commit_id)}.{note}" if note else self._marker(commit_id)
        )

    def _marker(self, commit_id: int) -> str:
        return f"{self.path}/_commits/{commit_id:012d}"

    def _read(self, commit_ids: Sequence[int], schema: str) -> DataFrame:
        if not commit_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, commit_ids))


class AppendTable(CommittedTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Read the current version of the table. The result is unaffected by later commits."""
        return self._read(self.commits(), self.schema).select(*self.columns)

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read a single commit, whether staged or recorded."""
        return self._read([commit_id], self.schema).select(*self.columns)

    def is_recorded(self, commit_id: int) -> bool:
        """Return whether a commit is recorded. The cost does not grow with the commit count."""
        return self._files.exists(self._marker(commit_id))

    def stage(self, commit_id: int, df: DataFrame) -> None:
        """Write a commit's data, which stays invisible until the commit is recorded."""
        if self.is_recorded(commit_id):
            raise ValueError(f"Commit {commit_id} of {self.path} is already recorded")
        self.write(commit_id, df.select(*self.columns))

    def append(self, commit_id: int, df: DataFrame) -> None:
        """Add `rows` as commit `number`, unless that is already recorded."""
        if not self.is_recorded(commit_id):
            self.stage(commit_id, df)
            self.record(commit_id)


class KeyedTable(CommittedTable):
    """A merge-on-read table in which a commit replaces all rows for the keys it contains.

    Write cost scales with the size of the change rather than the table. To keep reads cheap, the
    table is compacted into a full snapshot every `snapshot_every` commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.snapshot_every = snapshot_every

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. The result is unaffected by later commits.

        `matching` optionally restricts the result to the given values of one or more key columns.
        Other rows are filtered out at the scan, before any shuffle.
        """
        commit_ids = self._live_commits()
        df = self._read(
            commit_ids, f"{self.schema}, {CLEARED} boolean, {COMMIT} bigint"
        )
        if matching is not None:
            join_keys = matching.columns
            df = semi_join(
                bloom_prefilter(df, matching, join_keys), matching, join_keys
            )
        if len(commit_ids) > 1:
            df = get_latest_commit_rows(df, self.key, commit_ids[0])
        return df.where(F.isnull(CLEARED)).select(*self.columns)

    def upsert(
        self, commit_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows for its keys, unless `commit_id` is already recorded.

        Existing rows for the keys in `cleared` are deleted even if `df` has no replacements.
        """
        if commit_id in self.commits():
            return
        changes_df = df.select(*self.columns)
        if cleared is not None:
            tombstones_df = cleared.select(*self.key, F.lit(True).alias(CLEARED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if len(self._live_commits()) < self.snapshot_every:
            self.write(commit_id, changes_df)
            self.record(commit_id)
        else:
            unchanged_df = anti_join(self.read(), changes_df, self.key)
            self.write(commit_id, df.select(*self.columns).unionByName(unchanged_df))
            self.record(commit_id, SNAPSHOT)

    def _live_commits(self) -> list[int]:
        commit_ids: list[int] = []
        for commit_id, note in self.notes().items():
            if note == SNAPSHOT:
                commit_ids.clear()
            commit_ids.append(commit_id)
        return commit_ids


def get_latest_commit_rows(
    df: DataFrame, key: Sequence[str], base_commit_id: int
) -> DataFrame:
    """Return the rows from the latest commit for each key. The oldest commit, `base_commit_id`, is
    usually by far the largest, so it is excluded from the aggregation."""
    changes_df = df.where(F.col(COMMIT) > base_commit_id)
    latest_df = changes_df.groupBy(*key).agg(F.max(COMMIT).alias("_latest"))
    df = lookup(df, latest_df, key, "left")
    return df.where(F.col(COMMIT) == F.coalesce("_latest", COMMIT)).drop("_latest")
