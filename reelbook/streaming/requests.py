"""Streaming jobs that serve and monitor URL requests.

A request can be redelivered at any time, so the deduplication state retains every request id.
On a cluster, use the RocksDB state store.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import exceeds_gap, utc_hour
from reelbook.functions.urls import DEFAULT_SITE, Site, classify_url
from reelbook.operators.report_store import ReportStore
from reelbook.operators.routing import with_route
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY
from reelbook.sources.stored_tables import KeyedTable
from reelbook.streaming.feed import LANDED_FILES, Feed, with_state
from reelbook.workers import stream_states
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import resolve_output_path

LATENESS_THRESHOLD = timedelta(hours=1)
BURST_GAP = timedelta(minutes=30)


def stream_video_report(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Append each incoming request's report rows and errors to the output tables, exactly once.

    A video is summarized on its first request, and the summary is cached for later requests.
    Videos that are never requested are not summarized. Each batch reads the other tables as of
    its processing time.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "served_reports")
    store = ReportStore(catalog, output, load_model)

    def write_batch(batch_id: int, routed_df: DataFrame) -> None:
        catalog.catch_up()
        store.add_portion(batch_id, routed_df)

    requests_df = _read_deduplicated_requests(catalog, feed).select("request_id", "url")
    feed.run(with_route(requests_df, site), output, write_batch, stateful=True)
    return store.report.read()


def stream_url_class_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Count requests per UTC hour and URL class, and how many landed over an hour late."""
    output = resolve_output_path(spark, output, "url_class_counts")
    schema = "hour_start timestamp, url_class string, n_requests bigint, n_late bigint"
    table = KeyedTable(spark, output, schema, ["hour_start", "url_class"])

    requested_at = F.col("requested_at")
    grouped = _read_deduplicated_requests(Catalog(spark, data_dir), feed).groupBy(
        utc_hour(requested_at).alias("hour_start"),
        F.coalesce(classify_url(F.col("url"), site), F.lit("no_url")).alias(
            "url_class"
        ),
    )
    is_late = exceeds_gap(F.col("landed_at"), requested_at, LATENESS_THRESHOLD)
    counts_df = grouped.agg(
        F.count("*").alias("n_requests"), F.count_if(is_late).alias("n_late")
    )
    feed.run(counts_df, output, table.upsert, stateful=True)
    return table.read()


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each collection's requests into bursts that a single crawl could serve.

    A gap of more than 30 minutes starts a new burst, and a late request can merge two bursts.
    Bursts are kept in streaming state, so a batch reads no table and writes only changed bursts.
    """
    output = resolve_output_path(spark, output, "request_bursts")
    schema = (
        "source_type string, collection_key string, first_at timestamp, last_at timestamp,"
        " n_requests bigint"
    )
    table = KeyedTable(spark, output, schema, [*COLLECTION_KEY, "first_at"])

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id, batch_df.where("n_requests > 0"), batch_df.where("n_requests = 0")
        )

    routed_df = with_route(
        _read_deduplicated_requests(Catalog(spark, data_dir), feed), site
    )
    gap_micros = BURST_GAP // timedelta(microseconds=1)
    bursts_df = with_state(
        routed_df.select(
            *COLLECTION_KEY, F.unix_micros("requested_at").alias("time")
        ).dropna(),
        COLLECTION_KEY,
        combine=partial(stream_states.combine_requests, gap_micros),
        advance=partial(stream_states.advance_bursts, gap_micros),
        state=stream_states.BURST_STATE_SCHEMA,
        result="first_at long, last_at long, n_requests long",
    )
    timestamp_columns = {
        name: F.timestamp_micros(name) for name in ("first_at", "last_at")
    }
    feed.run(
        bursts_df.withColumns(timestamp_columns), output, write_batch, stateful=True
    )
    return table.read()


def _read_deduplicated_requests(catalog: Catalog, feed: Feed) -> DataFrame:
    return feed.read(catalog, "url_requests").dropDuplicates(["request_id"])
