"""Query subsequent snapshots of videos (fetches) and of entire collections (crawls)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.operators.joins import anti_join
from reelbook.operators.ranking import last_row_per_group
from reelbook.operators.sequences import Sequences, max_before, min_after, sum_before
from reelbook.sources.schemas import (
    COLLECTION_KEY,
    CRAWL_ORDER,
    FETCH_ORDER,
    VIDEO_KEY,
    VIDEO_FIELDS,
)


def is_usable_crawl() -> Column:
    """Check whether a crawl captured its entire collection. An empty list counts as complete."""
    return F.isnull("fetch_error") & F.isnotnull("video_ids")


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    """Return the latest usable crawl of each collection."""
    return last_row_per_group(
        crawls.where(is_usable_crawl()), COLLECTION_KEY, CRAWL_ORDER
    )


def explode_crawl_entries(crawls: DataFrame) -> DataFrame:
    """Explode crawls into entries numbered from 0. Hidden videos (null IDs) leave gaps."""
    exploded = crawls.select(*COLLECTION_KEY, F.posexplode("video_ids"), "crawl_id")
    return exploded.where(F.isnotnull("col")).select(
        *COLLECTION_KEY,
        F.col("pos").cast("long").alias("item_no"),
        F.col("col").alias("video_id"),
        "crawl_id",
    )


def get_current_entries(items: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return each collection's entries from its latest usable crawl, falling back to `items`."""
    latest_crawls = get_latest_crawls(crawls)
    uncrawled_items = anti_join(items, latest_crawls, COLLECTION_KEY).distinct()
    return explode_crawl_entries(latest_crawls).unionByName(
        uncrawled_items, allowMissingColumns=True
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each video, even if it failed."""
    return last_row_per_group(
        fetches.select(*VIDEO_FIELDS, "fetch_id", "fetched_at"), VIDEO_KEY, FETCH_ORDER
    )


def get_current_videos(videos: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each video's latest fetch, falling back to its row in `videos`."""
    return get_latest_fetches(fetches.unionByName(videos, allowMissingColumns=True))


def group_fetches_into_runs(fetches: DataFrame, state: Column) -> DataFrame:
    """Group each video's consecutive fetches with the same non-null `state` (gaps and islands).

    Each run has a 1-based `run_no`, `state`, `first_at`, `last_at`, `n_fetches`, `last_error`
    (from its last fetch) and `next_at` (the start of the next run).
    """
    snapshots = fetches.select(
        *VIDEO_KEY, *FETCH_ORDER, "fetch_error", state.alias("state")
    ).distinct()
    with_lag_lead = Sequences.by_range(snapshots, VIDEO_KEY, FETCH_ORDER).scan(
        previous=max_before(F.struct(*FETCH_ORDER, "state")),
        next_at=min_after(F.col("fetched_at")),
    )
    is_run_start = (~F.col("state").eqNullSafe(F.col("previous.state"))).cast("long")
    numbered = with_lag_lead.scan(earlier_runs=sum_before(is_run_start)).rows

    sort_key = F.struct(*FETCH_ORDER)
    runs = numbered.groupBy(
        *VIDEO_KEY, (F.col("earlier_runs") + is_run_start).alias("run_no"), "state"
    )
    return runs.agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("n_fetches"),
        F.max_by("fetch_error", sort_key).alias("last_error"),
        F.max_by("next_at", sort_key).alias("next_at"),
    )


def as_of_join(
    probes: DataFrame,
    time_col: str,
    snapshots: DataFrame,
    keys: list[str],
    order_by: list[str],
) -> DataFrame:
    """Add to each probe row the ID of its key's latest snapshot at or before `time_col`.

    `order_by` names the snapshot time and ID columns. The ID is null if no snapshot matches.
    Both inputs are unioned into one timeline per key and the snapshots are forward-filled, so cost
    scales with the sum of the input sizes, not their product. `probes` must have no duplicates.
    """
    snapshot_time_col, snapshot_id_col = order_by
    payload = F.struct(*(name for name in probes.columns if name not in keys))
    probe_events = probes.select(
        *keys, F.col(time_col).alias("time"), payload.alias("probe")
    )
    snapshot_events = snapshots.groupBy(
        *keys, F.col(snapshot_time_col).alias("time")
    ).agg(F.max(snapshot_id_col).alias("reading_id"))
    # Snapshots have a null `probe`, so they sort before probes with the same timestamp.
    events = probe_events.unionByName(snapshot_events, allowMissingColumns=True)
    timeline = Sequences.by_range(events, keys, ["time", "probe"]).scan(
        latest=max_before(F.when(F.isnull("probe"), F.struct("time", "reading_id")))
    )
    filled_probes = timeline.rows.where(F.isnotnull("probe"))
    return filled_probes.select(
        *keys, "probe.*", F.col("latest.reading_id").alias(snapshot_id_col)
    )
