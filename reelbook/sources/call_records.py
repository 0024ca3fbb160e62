"""Stored responses and failed attempts for the calls that a harvest makes to the site.

An *answer* is a final response, including permanent errors such as a private video. A transient
failure, such as a timeout, is stored as an *attempt*, and the call stays *open* until answered.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import anti_join, bloom_prefilter
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import (
    COLLECTION_KEY,
    STREAM_KEY,
    TABLES,
    TRACK_KEY,
    VIDEO_KEY,
)
from reelbook.sources.stored_tables import AppendTable

# Sentinel position for the placeholder row of a list that could not be fetched.
UNLISTED = -1


class Step(NamedTuple):
    """Describes a client method: its argument columns, its schema (arguments plus record fields)
    and the landed table, if any, to which its responses are written directly."""

    keys: list[str]
    columns: str
    table: str | None = None


STEPS = {
    "entries": Step(
        COLLECTION_KEY, "source_type string, collection_key string, video_id string"
    ),
    "video": Step(
        VIDEO_KEY, TABLES["videos"].removesuffix(", fetch_error string"), "videos"
    ),
    "languages": Step(VIDEO_KEY, "video_id string, lang_code string"),
    "caption": Step(
        TRACK_KEY, "video_id string, lang_code string, srt string", "caption_tracks"
    ),
    "streams": Step(
        VIDEO_KEY, "video_id string, audio_only boolean, size_bytes bigint"
    ),
    "audio": Step(STREAM_KEY, TABLES["audio"], "audio"),
}


class CallRecords:
    """Responses and failed attempts for each step, stored alongside the `landed` tables."""

    def __init__(self, landed: Catalog):
        self._landed = landed

    def answers(self, step: str) -> AppendTable:
        """Return the table of final response records. A failed or empty call ends with a row whose
        `position` is null."""
        _, columns, table = STEPS[step]
        path = (
            self._landed.path(table) if table else f"{self._landed.root}/lists/{step}"
        )
        schema = f"{columns}, position bigint, fetch_error string"
        return AppendTable(self._landed.spark, path, schema)

    def attempts(self, step: str) -> AppendTable:
        """Return the table of transient failures. Each row has the call's keys, a 1-based
        `attempt_no`, the `n_records` fetched before the failure, and the `fetch_error`.
        """
        keys, columns, _ = STEPS[step]
        key_schema = ", ".join(columns.split(", ")[: len(keys)])
        schema = (
            f"{key_schema}, attempt_no bigint, n_records bigint, fetch_error string"
        )
        return AppendTable(
            self._landed.spark, f"{self._landed.root}/attempts/{step}", schema
        )

    def last_attempts(self, step: str) -> DataFrame:
        """Return the latest failed attempt per call, including calls that have since completed."""
        latest = F.max(F.struct("attempt_no", "n_records", "fetch_error")).alias("last")
        keys = STEPS[step].keys
        return (
            self.attempts(step)
            .read()
            .groupBy(*keys)
            .agg(latest)
            .select(*keys, "last.*")
        )

    def open_calls(self, step: str) -> DataFrame:
        """Return the latest failed attempt for each call that has no final response."""
        keys = STEPS[step].keys
        latest = self.last_attempts(step)
        return anti_join(
            latest, bloom_prefilter(self.answers(step).read(), latest, keys), keys
        )

    def failures(self, step: str) -> DataFrame:
        """Return the keys and `fetch_error` of calls that failed permanently or are still open."""
        failed = self._outcomes(step, F.isnotnull("fetch_error"))
        return failed.select(*STEPS[step].keys, "fetch_error")

    def log(self) -> DataFrame:
        """Return one row per call with `step`, `subject`, `n_records`, `fetch_error`, `is_open`
        and `n_attempts`, which includes the attempt that produced the final response.
        """
        return reduce(DataFrame.union, map(self._log_of, STEPS))

    def _log_of(self, step: str) -> DataFrame:
        keys = STEPS[step].keys
        attempt_counts = self.last_attempts(step).select(*keys, "attempt_no")
        calls = self._outcomes(step, F.lit(True)).join(attempt_counts, keys, "left")
        return calls.select(
            F.lit(step).alias("step"),
            F.concat_ws(" ", *keys).alias("subject"),
            "n_records",
            "fetch_error",
            "is_open",
            F.expr("zeroifnull(attempt_no) + if(is_open, 0, 1)").alias("n_attempts"),
        )

    def _outcomes(self, step: str, predicate: Column) -> DataFrame:
        """Aggregate the response rows matching `predicate` by call, and add all open calls."""
        responses = (
            self.answers(step).read().where(~F.col("position").eqNullSafe(UNLISTED))
        )
        responses = responses.where(predicate)
        completed = responses.groupBy(*STEPS[step].keys).agg(
            F.count("position").alias("n_records"),
            F.max("fetch_error").alias("fetch_error"),
        )
        pending = (
            self.open_calls(step).drop("attempt_no").withColumn("is_open", F.lit(True))
        )
        return completed.withColumn("is_open", F.lit(False)).unionByName(pending)
