"""Ingest tables from the remote site in batches, never repeating a call with a committed response."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.operators.captions import PREFERRED_LANGUAGES, pick_caption
from reelbook.operators.joins import semi_join, anti_join
from reelbook.operators.metadata import NOT_FOUND, UNKNOWN_URL
from reelbook.operators.speech import pick_audio_stream
from reelbook.sources.call_records import STEPS, UNLISTED, CallRecords
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY, TABLES, VIDEO_KEY
from reelbook.sources.stored_tables import AppendTable
from reelbook.workers.site_client import Connection
from reelbook.workspace import keep, materialize_with_count, scratch_scope

CALLS_PER_COMMIT = 100_000
MAX_ATTEMPTS = 5

ResponseTransform = Callable[[DataFrame], DataFrame]


class Harvester:
    """Populates the `landed` tables using at most `connections` concurrent clients.

    Responses are committed in batches of about `calls_per_commit` calls. Each method requests only
    keys with no committed response, so an interrupted harvest can safely be rerun. A call that hits
    a transient error is retried once per subsequent harvest, up to `max_attempts` attempts in total.
    In the meantime, provisional rows in the landed tables report it as failed.
    """

    def __init__(
        self,
        landed: Catalog,
        connection: Connection,
        connections: int | None = None,
        calls_per_commit: int = CALLS_PER_COMMIT,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        if min(calls_per_commit, max_attempts) < 1:
            raise ValueError("calls_per_commit and max_attempts must be at least 1")
        self.calls = CallRecords(landed)
        self._landed = landed
        self._connection = connection
        self._n_tasks = connections or landed.spark.sparkContext.defaultParallelism
        self._calls_per_commit = calls_per_commit
        self._max_attempts = max_attempts

    def land_entries(self, collections: DataFrame) -> DataFrame:
        """Ingest and return the entries of the routed `collections`, ignoring incomplete listings."""
        items, _ = self._ask_for_lists(
            "entries", collections.dropna(subset=COLLECTION_KEY)
        )
        visible_items = items.where(F.isnotnull("video_id")).withColumnRenamed(
            "position", "item_no"
        )
        self._add(self._table("collection_items"), visible_items, COLLECTION_KEY)
        return semi_join(self._landed["collection_items"], collections, COLLECTION_KEY)

    def land_videos(self, entries: DataFrame) -> DataFrame:
        """Ingest and return the metadata or fetch error for each video in `entries`."""
        with self._showing_open_calls("videos", video=_to_video_rows):
            self._ask("video", entries, _to_video_rows)
        return semi_join(self._landed["videos"], entries, VIDEO_KEY)

    def land_captions(self, videos: DataFrame, only_preferred: bool = False) -> None:
        """Ingest the videos' caption tracks. If listing a video's languages fails, a track in the
        most preferred language may still exist, so that track is recorded as failed."""
        with self._showing_open_calls(
            "caption_tracks", languages=_to_failed_track_rows, caption=_identity
        ):
            languages, failed = self._ask_for_lists("languages", videos)
            tracks = semi_join(languages, videos, VIDEO_KEY).where(
                F.isnotnull("lang_code")
            )
            self._ask("caption", pick_caption(tracks) if only_preferred else tracks)
            self._add(
                self.calls.answers("caption"), _to_failed_track_rows(failed), VIDEO_KEY
            )
        cues = self._table("caption_cues")
        cues.append(0, cues.read())

    def land_streams(self, videos: DataFrame) -> None:
        """Ingest the videos' streams. A failed listing becomes a placeholder audio stream that is
        never downloaded, so the video is reported as a failed download rather than as silent.
        """
        with self._showing_open_calls("media_streams", streams=_to_failed_stream_rows):
            items, failed = self._ask_for_lists("streams", videos)
            streams = items.fillna({"audio_only": False}).withColumnRenamed(
                "position", "stream_no"
            )
            self._add(
                self._table("media_streams"),
                streams.unionByName(_to_failed_stream_rows(failed)),
                VIDEO_KEY,
            )

    def land_audio(self, videos: DataFrame) -> None:
        """Download the first audio-only stream of each video."""
        audio_streams = pick_audio_stream(
            self._landed["media_streams"].join(videos, VIDEO_KEY, "left_semi")
        )
        self._ask("audio", audio_streams.where(F.col("stream_no") != UNLISTED))

    def _ask(
        self,
        step: str,
        requested: DataFrame,
        transform: ResponseTransform | None = None,
    ) -> None:
        """Call the client method `step` for each key in `requested` with no committed response."""
        keys = STEPS[step].keys
        answers = self.calls.answers(step)
        schema = StructType.fromDDL(f"{answers.schema}, may_pass boolean")
        fetch = partial(self._connection.call, step, to_arrow_schema(schema))
        missing_keys = anti_join(
            requested.select(*keys).distinct(), answers.read(), keys
        )
        last_attempts = self.calls.last_attempts(step).select(*keys, "attempt_no")
        next_attempts = missing_keys.join(last_attempts, keys, "left")
        next_attempts = next_attempts.withColumn(
            "attempt_no", F.zeroifnull("attempt_no") + 1
        )
        pending = next_attempts.where(F.col("attempt_no") <= self._max_attempts)
        with scratch_scope(self._landed.spark):
            for batch in self._portions(pending):
                requests = batch.select(*keys).repartition(self._n_tasks, *keys)
                responses = requests.mapInArrow(fetch, schema)
                with scratch_scope(self._landed.spark):
                    self._store(
                        step, batch, transform(responses) if transform else responses
                    )

    def _store(self, step: str, batch: DataFrame, responses: DataFrame) -> None:
        """Execute the calls by materializing `responses`, and commit each as a final response or a
        failed attempt. Partial listings interrupted by a transient error count as failed attempts.

        `batch` carries each call's `attempt_no`, so committing does not read earlier commits.
        """
        keys = STEPS[step].keys
        responses, n_retryable = materialize_with_count(responses, F.col("may_pass"))
        if n_retryable:
            retryable = responses.where("may_pass")
            attempts = self.calls.attempts(step)
            outcomes = semi_join(responses, retryable, keys).groupBy(*keys)
            outcomes = outcomes.agg(
                F.count("position").alias("n_records"),
                F.max("fetch_error").alias("fetch_error"),
            )
            attempts.append(attempts.next_commit(), outcomes.join(batch, keys))
            responses = anti_join(responses, retryable, keys)
        answers = self.calls.answers(step)
        answers.append(answers.next_commit(), responses)

    @contextmanager
    def _showing_open_calls(
        self, table_name: str, **transforms: ResponseTransform
    ) -> Iterator[None]:
        """On exit, write a provisional row for each unresolved call of the given steps. Provisional
        rows are cleared on entry so a response never appears alongside its earlier failure.
        """
        provisional = self._landed.provisional(table_name)
        if provisional.commits():
            provisional.append(provisional.next_commit(), provisional.read().limit(0))
        yield
        failed_dfs = []
        for step, transform in transforms.items():
            if self.calls.attempts(step).commits():
                response_schema = StructType.fromDDL(self.calls.answers(step).schema)
                failed = transform(self.calls.open_calls(step).to(response_schema))
                failed_dfs.append(failed.select(*provisional.columns))
        if failed_dfs:
            provisional.append(
                provisional.next_commit(), reduce(DataFrame.union, failed_dfs)
            )

    def _ask_for_lists(
        self, step: str, requested: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch listings, returning the items of all complete ones and a row per failed one."""
        self._ask(step, requested)
        answers = self.calls.answers(step).read()
        failed = answers.where(F.isnotnull("fetch_error") & F.isnull("position"))
        items = answers.where(F.isnotnull("position"))
        return anti_join(items, failed, STEPS[step].keys), failed

    def _portions(self, pending: DataFrame) -> Iterator[DataFrame]:
        pending, n_calls = materialize_with_count(pending)
        n_batches = math.ceil(n_calls / self._calls_per_commit)
        if n_batches <= 1:
            yield pending
            return
        batch_col = F.pmod(F.xxhash64(*pending.columns), F.lit(n_batches))
        batched = keep(pending.withColumn("portion", batch_col).orderBy("portion"))
        for batch_no in range(n_batches):
            yield batched.where(F.col("portion") == batch_no).drop("portion")

    def _table(self, name: str) -> AppendTable:
        return AppendTable(self._landed.spark, self._landed.path(name), TABLES[name])

    @staticmethod
    def _add(table: AppendTable, df: DataFrame, keys: list[str]) -> None:
        table.append(table.next_commit(), anti_join(df, table.read(), keys))


def _to_video_rows(answers: DataFrame) -> DataFrame:
    error = F.coalesce("fetch_error", F.when(F.isnull("position"), NOT_FOUND))
    return answers.withColumn("fetch_error", error).fillna({"watch_url": UNKNOWN_URL})


def _to_failed_track_rows(failed_lists: DataFrame) -> DataFrame:
    placeholders = {
        "lang_code": F.lit(PREFERRED_LANGUAGES[0]),
        "srt": F.lit(None).cast("string"),
        "position": F.lit(UNLISTED).cast("long"),
    }
    return failed_lists.withColumns(placeholders)


def _to_failed_stream_rows(failed_lists: DataFrame) -> DataFrame:
    placeholders = {
        "stream_no": F.lit(UNLISTED).cast("long"),
        "audio_only": F.lit(True),
    }
    return failed_lists.drop("position").withColumns(placeholders)


def _identity(answers: DataFrame) -> DataFrame:
    return answers
