"""File source configuration and helpers for running streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import TABLES
from reelbook.sources.stored_tables import COMMIT
from reelbook.workers.stream_states import advance_key
from reelbook.workspace import keep, scratch_scope


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files in `inbox`, which defaults to the landed table's path.

    Each micro-batch reads up to `files_per_batch` files. The query stops once all available data
    is processed, unless `poll_every` sets a trigger interval such as `"1 minute"`.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    poll_every: str | None = None

    def read(self, catalog: Catalog, table: str) -> DataFrame:
        """Read `table` as a stream, using its declared schema."""
        # A glob pattern lets the table path match either a single file or a directory.
        path = self.inbox or f"{catalog.root}/{{{table}.parquet}}"
        reader = catalog.spark.readStream.schema(TABLES[table])
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        if not self.inbox and (bucketed_table := catalog.bucketed(table)):
            return bucketed_table.follow(reader)
        return reader.parquet(path).drop(COMMIT)

    def run(
        self,
        stream_df: DataFrame,
        output: str,
        write_batch: Callable[[int, DataFrame], None],
        stateful: bool = False,
    ) -> None:
        """Run the query, calling `write_batch` with each batch's id and new or updated rows.

        After a restart, the last batch may be replayed with the same id and rows. Using the batch
        id as the commit id makes the write idempotent.

        A `stateful` stream updates its state when a batch is evaluated, so each batch is
        materialized exactly once, even if `write_batch` reads it twice or skips it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_id, keep(batch_df) if stateful else batch_df)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output}/_progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


LANDED_FILES = Feed()


def with_state(
    stream_df: DataFrame,
    keys: Sequence[str],
    *,
    combine: Callable,
    advance: Callable,
    state: str,
    result: str,
) -> DataFrame:
    """Update each key's state with `advance`, emitting `keys` and `result` for the keys in a batch.

    `combine` pre-aggregates rows into the `state` schema before the shuffle. Both callbacks
    are described in `reelbook.workers.stream_states`.
    """

    def with_keys(ddl: str) -> StructType:
        return StructType(
            [*stream_df.select(*keys).schema, *StructType.fromDDL(ddl)]
        ).toNullable()

    combined_df = stream_df.mapInArrow(
        partial(combine, to_arrow_schema(with_keys(state))), with_keys(state)
    )
    return combined_df.groupBy(*keys).applyInPandasWithState(
        partial(advance_key, advance, with_keys(result).names),
        with_keys(result),
        state,
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
