"""Jobs that merge new fetches and crawls into the stored videos and collection entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators import readings
from reelbook.sources.catalog import Catalog
from reelbook.sources.lookup_tables import KeyedLookupTable
from reelbook.sources.schemas import (
    COLLECTION_KEY,
    CRAWL_ORDER,
    FETCH_ORDER,
    TABLES,
    VIDEO_KEY,
)
from reelbook.sources.stored_tables import AppendTable, KeyedTable
from reelbook.workspace import (
    keep,
    materialize_with_count,
    resolve_output_path,
    scratch_scope,
)


class StoredVideos:
    """The video catalog. Each row records its source fetch so stale data cannot overwrite it.

    A merge reads only the buckets for the videos in its batch and writes only changed rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{TABLES['videos']}, fetch_id bigint, fetched_at timestamp, change string"
        )
        self.table = KeyedLookupTable(spark, path, schema, VIDEO_KEY)

    def start_from(self, videos: DataFrame) -> None:
        """Initialize the catalog from `videos`, unless it is already initialized."""
        initial_rows = videos.selectExpr(
            "*",
            "bigint(null) as fetch_id",
            "timestamp(null) as fetched_at",
            "'kept' as change",
        )
        self.table.upsert(0, initial_rows)

    def merge(self, fetches: DataFrame) -> None:
        """Upsert each video's latest fetch in the batch if it is newer than the stored one."""
        change_type = F.when(F.col("stored.change") != "inserted", "updated").otherwise(
            "inserted"
        )
        with scratch_scope(self.table.spark):
            updates = _filter_newer_than_stored(
                keep(readings.get_latest_fetches(fetches)), self.table, FETCH_ORDER
            )
            self.table.upsert(
                self.table.next_commit(), updates.withColumn("change", change_type)
            )


class StoredEntries:
    """Tables of collection entries, each collection's last applied crawl, and unusable crawls."""

    def __init__(self, spark: SparkSession, path: str):
        entry_schema = f"{TABLES['collection_items']}, crawl_id bigint"
        crawl_schema = "source_type string, collection_key string, crawled_at timestamp, crawl_id bigint"
        self.table = KeyedTable(spark, path, entry_schema, COLLECTION_KEY)
        self.unusable = AppendTable(
            spark, f"{path}_unusable", TABLES["collection_crawls"]
        )
        self._applied = KeyedLookupTable(
            spark, f"{path}_crawls", crawl_schema, COLLECTION_KEY
        )

    def start_from(self, items: DataFrame) -> None:
        """Initialize the entries table from `items`, unless it is already initialized."""
        self.table.upsert(
            0, items.distinct().selectExpr("*", "bigint(null) as crawl_id")
        )

    def merge(self, crawls: DataFrame) -> None:
        """Overwrite each collection's entries with its latest usable crawl, if that is newer."""
        unusable = crawls.where(~readings.is_usable_crawl()).dropDuplicates(
            ["crawl_id"]
        )
        new_unusable = unusable.join(self.unusable.read(), "crawl_id", "left_anti")
        self.unusable.append(self.unusable.next_commit(), new_unusable)

        with scratch_scope(self.table.spark):
            latest = keep(readings.get_latest_crawls(crawls))
            updates, n_updates = materialize_with_count(
                _filter_newer_than_stored(latest, self._applied, CRAWL_ORDER)
            )
            if n_updates:
                # Mark crawls as applied last, so a crash in between only reapplies them next run.
                self.table.upsert(
                    self.table.next_commit(),
                    readings.explode_crawl_entries(updates),
                    updates,
                )
                self._applied.upsert(self._applied.next_commit(), updates)


def video_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert the latest fetch for each video into the stored video catalog.

    Fetches are split by arrival time into `deliveries` equal intervals, each committed atomically
    and in order. Late or duplicate fetches never overwrite newer data. `change` indicates whether a
    video was `inserted`, `updated` or `kept` since the catalog was initialized from `videos`.
    """
    if deliveries < 1:
        raise ValueError("deliveries must be at least 1")
    catalog = Catalog(spark, data_dir)
    stored = StoredVideos(spark, resolve_output_path(spark, output, "video_catalog"))
    stored.start_from(catalog["videos"])

    fetches = catalog["video_fetches"]
    landed_us = F.unix_micros("landed_at")
    min_us, max_us = fetches.agg(F.min(landed_us), F.max(landed_us)).first()
    if min_us is not None:
        interval_us = (max_us - min_us) // deliveries + 1
        for start_us in range(min_us, max_us + 1, interval_us):
            start_ts, end_ts = (
                F.timestamp_micros(F.lit(us))
                for us in (start_us, start_us + interval_us - 1)
            )
            stored.merge(fetches.where(F.col("landed_at").between(start_ts, end_ts)))
    return stored.table.read()


def collection_sync(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replace each collection's stored entries with those from its latest complete crawl.

    Collections without a complete crawl keep their entries, with a null `crawl_id`. Crawls that
    failed or have no video list are written to `<output>_unusable`. The job is idempotent.
    """
    catalog = Catalog(spark, data_dir)
    stored = StoredEntries(
        spark, resolve_output_path(spark, output, "collection_entries")
    )
    stored.start_from(catalog["collection_items"])
    stored.merge(catalog["collection_crawls"])
    return stored.table.read()


def _filter_newer_than_stored(
    latest: DataFrame, table: KeyedLookupTable, order_cols: list[str]
) -> DataFrame:
    """Return `latest` rows that are new or newer than their `table` row, attached as `stored`."""
    stored = table.read(matching=latest).select(
        *table.key, F.struct("*").alias("stored")
    )
    is_newer = F.struct(*order_cols) > F.struct(
        *(f"stored.{name}" for name in order_cols)
    )
    return latest.join(stored, list(table.key), "left").where(
        F.isnull("stored") | is_newer
    )
