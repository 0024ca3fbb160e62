"""Jobs that bucket the landed tables for selective reads."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.files import HadoopFileSystem
from reelbook.operators.readings import get_current_entries, get_current_videos
from reelbook.sources.bucketed_tables import BucketedTable
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import BUCKET_KEYS, LOOKUP_KEYS, TABLES, SECONDARY_KEYS
from reelbook.workspace import (
    frees_scratch,
    keep,
    keeps_only_result,
    resolve_output_path,
    run_concurrently,
)


@frees_scratch
def bucket_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (),
    n_buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copy the landed tables to the `output` directory, bucketed by their lookup keys.

    Listings, reports and the report stream return the same rows from the copy without shuffling
    the entry, caption or audio tables, and small request sets benefit from bucket pruning. Rows
    are deduplicated, and skewed keys are spread across multiple buckets. There is one task per
    bucket, so `n_buckets` defaults to the number of shuffle partitions.

    A rerun with the same `output` applies inserts, updates and deletes since the last run and
    resumes an interrupted copy. Each table is updated atomically, so concurrent reads are safe.
    Superseded rows remain on disk; to compact them or change the bucket count, run this job with
    the copy as its input. Change detection scans both source and target in full, so use `tables`
    to limit which tables are compared. The others are left unchanged.

    Tables without a lookup key are bucketed by their first column, which is their ID. For all other
    tables, the result reports `n_rows`, `n_keys` and the maximum rows per key (`most_rows`).
    """
    landed = Catalog(spark, data_dir)
    target = Catalog(spark, resolve_output_path(spark, output, "bucketed"))
    _sync_bucketed_tables(
        _get_tables_to_sync(landed, target, tables),
        landed.__getitem__,
        target,
        n_buckets,
    )
    target.catch_up()
    return reduce(
        DataFrame.union, (_compute_table_stats(target, name) for name in LOOKUP_KEYS)
    )


@keeps_only_result
def refresh_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (),
    n_buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh a bucketed copy of the catalog in `output` with the latest fetches and crawls.

    Works like `bucket_catalog`, except that each video reflects its latest fetch, even a failed
    one, and each collection its latest complete crawl. Listings and reports on the copy therefore
    show the last observed state of the site. Only changed rows are written.

    Returns `n_rows` and `n_keys` for each `table_name` and `change` (`inserted`, `updated` or
    `deleted`) applied in this run. The job is idempotent.
    """
    landed = Catalog(spark, data_dir)
    target = Catalog(spark, resolve_output_path(spark, output, "current"))
    names = _get_tables_to_sync(landed, target, tables)
    changes = _sync_bucketed_tables(
        names, partial(_read_current_table, landed), target, n_buckets
    )
    return reduce(DataFrame.union, map(_count_changes, names, changes))


def _read_current_table(landed: Catalog, name: str) -> DataFrame:
    if name == "videos":
        return keep(get_current_videos(landed[name], landed["video_fetches"]))
    if name == "collection_items":
        return keep(get_current_entries(landed[name], landed["collection_crawls"]))
    return landed[name]


def _get_tables_to_sync(
    landed: Catalog, target: Catalog, requested: Sequence[str]
) -> list[str]:
    """Return the `requested` tables (default: all landed) plus any missing from `target`."""
    fs = HadoopFileSystem(landed.spark)
    names = [
        name for name in TABLES if name in LOOKUP_KEYS or fs.exists(landed.path(name))
    ]
    if unknown := sorted(set(requested) - set(names)):
        raise ValueError(f"{landed.root} has no table {', '.join(unknown)}")
    existing = {
        name
        for name in names
        if (table := target.bucketed(name)) and table.is_written()
    }
    return [
        name for name in names if name in (requested or names) or name not in existing
    ]


def _sync_bucketed_tables(
    names: list[str],
    read_source: Callable[[str], DataFrame],
    target: Catalog,
    n_buckets: int | None,
) -> list[DataFrame]:
    """Sync the named tables from `read_source` to `target` and return the changes per table."""

    def sync_table(name: str) -> DataFrame:
        layout = target.path(name), TABLES[name], BUCKET_KEYS[name], n_buckets
        table = BucketedTable.to_write(target.spark, *layout)
        return table.fill(read_source(name), SECONDARY_KEYS.get(name, []))

    return run_concurrently(
        target.spark, *(partial(sync_table, name) for name in names)
    )


def _compute_table_stats(catalog: Catalog, name: str) -> DataFrame:
    key_counts = catalog[name].groupBy(*LOOKUP_KEYS[name]).count()
    return key_counts.select(
        F.lit(name).alias("table_name"),
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.max("count").alias("most_rows"),
    ).where("n_keys > 0")


def _count_changes(name: str, changes: DataFrame) -> DataFrame:
    key_counts = changes.groupBy("change", *BUCKET_KEYS[name]).count()
    return key_counts.groupBy(F.lit(name).alias("table_name"), "change").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_keys")
    )
