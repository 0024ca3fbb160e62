"""Result tables for streaming key lookups that stay cheap as the commit history grows."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.joins import semi_join, anti_join
from reelbook.settings import BUCKET_ROWS
from reelbook.sources.stored_tables import (
    CLEARED,
    COMMIT,
    SNAPSHOT,
    CommittedTable,
    get_latest_commit_rows,
)
from reelbook.workspace import materialize_with_count, scratch_scope

BUCKET = "bucket"

# Also limits the number of bucket IDs that a lookup collects to the driver.
_MAX_BUCKETS = 2**16

# Above this many folders, individual existence checks are slower than listing the parent.
_MAX_SINGLE_PROBES = 16

_MERGED_AT_ONCE = 8


class _Segment(NamedTuple):
    """A folder containing the rows of `n_commits` consecutive commits, ending at commit `number`.
    The bucket count is a power of two."""

    number: int
    folder: str
    n_commits: int = 1
    n_rows: int = 1
    n_buckets: int = 1


class LookupTable(CommittedTable):
    """An append-only table whose commits are hash-partitioned by `key` into one folder per bucket.

    The bucket count scales with the commit size, so a lookup reads one small bucket per key
    regardless of how large the commit is. Tiered compaction copies every eight commits into one
    segment under `_merged`, every eight such segments into a larger one, and so on. The number of
    folders a lookup reads is therefore logarithmic in the number of commits.

    An instance reads the commit markers once and does not see later commits from other instances.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = key
        self._merged = CommittedTable(spark, f"{path}/_merged", schema)

    def commits(self) -> list[int]:
        """Return the recorded commit IDs in ascending order."""
        return list(self._recorded)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key is in `matching`, which is evaluated twice."""
        segments = [segment for segment in self._segments if segment.n_rows]
        if matching is None:
            return self._scan([segment.folder for segment in segments])
        matching, bucket_ids = self._typed(matching), [0]
        if (
            max_buckets := max((segment.n_buckets for segment in segments), default=1)
        ) > 1:
            (bucket_ids,) = matching.agg(
                F.collect_set(self._bucket(max_buckets))
            ).first()
        folders = [
            folder
            for segment in segments
            for folder in self._holding(segment, bucket_ids)
        ]
        return semi_join(self._scan(folders), matching, self.key)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return anti_join(self._typed(df), self.read(matching=df), self.key)

    def append(self, commit_id: int, df: DataFrame) -> None:
        """Append `df` as commit `commit_id`, unless already committed. Commit IDs must increase."""
        self._commit(commit_id, self._typed(df).select(*self.columns))

    def _commit(self, commit_id: int, df: DataFrame) -> None:
        if commit_id in self._recorded:
            return
        if commit_id < self.next_commit():
            raise ValueError(f"{self.path} already has commits after {commit_id}")
        segments = self._segments
        with scratch_scope(self.spark):
            df, n_rows = materialize_with_count(df)
            self._recorded[commit_id] = self._store(self, commit_id, df, 1, n_rows)
        segments.append(self._recorded[commit_id])

        n_commits = 1
        while len(self._recorded) % (n_commits * _MERGED_AT_ONCE) == 0:
            n_commits *= _MERGED_AT_ONCE
        if n_commits > 1:
            to_compact = _latest(segments, n_commits)
            with scratch_scope(self.spark):
                df, n_rows = self._merge(segments[to_compact])
                segments[to_compact] = [
                    self._store(self._merged, commit_id, df, n_commits, n_rows)
                ]

    def _merge(self, segments: list[_Segment]) -> tuple[DataFrame, int]:
        """Return the rows and row count of the compacted segment that replaces `segments`."""
        df = self._scan([segment.folder for segment in segments])
        return df, sum(segment.n_rows for segment in segments)

    @cached_property
    def _recorded(self) -> dict[int, _Segment]:
        return _get_segments(self)

    @cached_property
    def _segments(self) -> list[_Segment]:
        """The minimal list of segments that covers every row exactly once, oldest first."""
        segments = []
        compacted = _get_segments(self._merged)
        for commit_id, segment in self._recorded.items():
            segments[_latest(segments, segment.n_commits - 1)] = [segment]
            if commit_id in compacted:
                segments[_latest(segments, compacted[commit_id].n_commits)] = [
                    compacted[commit_id]
                ]
        return segments

    def _store(
        self,
        table: CommittedTable,
        commit_id: int,
        df: DataFrame,
        n_commits: int,
        n_rows: int,
    ) -> _Segment:
        n_buckets = min(2 ** (n_rows // BUCKET_ROWS.of(df)).bit_length(), _MAX_BUCKETS)
        bucketed = df.withColumn(BUCKET, self._bucket(n_buckets))
        bucketed = (
            bucketed.hint("rebalance", BUCKET)
            if n_buckets > 1
            else bucketed.coalesce(1)
        )
        table.write(commit_id, bucketed, partitions=[BUCKET])
        table.record(commit_id, f"{n_commits}.{n_rows}.{n_buckets}")
        return _Segment(
            commit_id, table.folder(commit_id), n_commits, n_rows, n_buckets
        )

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(n_buckets))

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast the key columns to the table's types, since a value's hash depends on its type."""
        fields = StructType.fromDDL(self.schema)
        return df.withColumns(
            {key: F.col(key).cast(fields[key].dataType) for key in self.key}
        )

    def _holding(self, segment: _Segment, bucket_ids: list[int]) -> list[str]:
        """Return a segment's folders for `bucket_ids`, which use the largest bucket count."""
        buckets = {bucket % segment.n_buckets for bucket in bucket_ids}
        if len(buckets) == segment.n_buckets:
            return [segment.folder]
        # An empty bucket has no folder.
        folders = {f"{segment.folder}/{BUCKET}={bucket}" for bucket in buckets}
        if len(folders) <= _MAX_SINGLE_PROBES:
            return sorted(filter(self._files.exists, folders))
        existing = (
            f"{segment.folder}/{name}" for name in self._files.names(segment.folder)
        )
        return sorted(folders.intersection(existing))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*folders)


class KeyedLookupTable(LookupTable):
    """A `LookupTable` with `KeyedTable` upsert semantics: a commit replaces the rows for its keys.

    The cost of reading or updating keys depends on the size of their buckets, not of the table.
    Compaction drops superseded rows, so a frequently updated key does not fill its bucket with old
    versions. Keys must not be null.
    """

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all current rows, or only those whose key is in `matching`."""
        df = super().read(matching)
        if len(self._segments) > 1:
            df = get_latest_commit_rows(df, self.key, self._segments[0].number)
        return df.where(F.isnull(CLEARED)).select(*self.columns)

    def upsert(
        self, commit_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key as commit `commit_id`, unless already committed.

        Existing rows for the keys in `cleared` are deleted even if `df` has no replacement rows.
        """
        changes = self._typed(df).select(*self.columns)
        if cleared is not None:
            tombstones = self._typed(cleared).select(
                *self.key, F.lit(True).alias(CLEARED)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(commit_id, changes)

    def _merge(self, segments: list[_Segment]) -> tuple[DataFrame, int]:
        df = self._scan([segment.folder for segment in segments])
        df = get_latest_commit_rows(df, self.key, segments[0].number).drop(COMMIT)
        # Tombstones must be kept while an older segment may still contain rows for their keys.
        is_full_compaction = segments[0] == self._segments[0]
        return materialize_with_count(
            df.where(F.isnull(CLEARED)) if is_full_compaction else df
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {CLEARED} boolean"
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, {COMMIT} bigint").limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )
        path_suffix = F.substring_index("_metadata.file_path", f"/{COMMIT}=", -1)
        return df.withColumn(
            COMMIT, F.substring_index(path_suffix, "/", 1).cast("long")
        )


def _get_segments(table: CommittedTable) -> dict[int, _Segment]:
    """Map each commit ID to its segment. A commit written by an `AppendTable` or `KeyedTable` is
    treated as a single bucket, and a snapshot covers all commits up to and including itself.
    """
    segments = {}
    for n_commits, (commit_id, note) in enumerate(table.notes().items(), start=1):
        sizes = (
            [n_commits]
            if note == SNAPSHOT
            else map(int, note.split(".") if note else [])
        )
        segments[commit_id] = _Segment(commit_id, table.folder(commit_id), *sizes)
    return segments


def _latest(segments: list[_Segment], n_commits: int) -> slice:
    """Return the slice of `segments` that covers the last `n_commits` commits."""
    start = len(segments)
    while n_commits > 0:
        start -= 1
        n_commits -= segments[start].n_commits
    return slice(start, None)
