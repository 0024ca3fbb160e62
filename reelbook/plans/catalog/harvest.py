"""Jobs that ingest data from the remote site into the landing tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators.harvesting import CALLS_PER_COMMIT, MAX_ATTEMPTS, Harvester
from reelbook.operators.metadata import drop_failed
from reelbook.operators.routing import route_seeds
from reelbook.operators.transcripts import get_uncaptioned_videos
from reelbook.sources.call_records import CallRecords
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.site_client import Connection, SiteClient
from reelbook.workspace import frees_scratch, keep, resolve_output_path


@frees_scratch
def harvest_collections(
    spark: SparkSession,
    data_dir: str,
    *,
    open_client: Callable[[], SiteClient],
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
    connections: int | None = None,
    calls_per_commit: int = CALLS_PER_COMMIT,
    max_attempts: int = MAX_ATTEMPTS,
    pause_s: float = 1.0,
) -> DataFrame:
    """Ingest the requested collections into a directory of tables for downstream jobs.

    Each collection and video is fetched once, even if requested or listed repeatedly, using at most
    `connections` concurrent clients. Audio is downloaded only for videos without caption text. An
    error or a response with invalid types fails only the affected video. A rerun with the same
    `output` skips calls whose responses are already committed.

    Timeouts and connection errors are transient: the call is retried twice, with a backoff of
    `pause_s` seconds and then double that. This counts as one attempt, and each rerun makes
    another, up to `max_attempts`. When a call recovers, its dependent data, such as a video's
    captions, is ingested too.

    Returns one row per call with its `step`, `subject`, `n_records` and `fetch_error`.
    """
    landed = Catalog(spark, resolve_output_path(spark, output, "landed"))
    connection = Connection(open_client, pause_s=pause_s)
    harvester = Harvester(
        landed, connection, connections, calls_per_commit, max_attempts
    )
    routed_seeds = keep(route_seeds(Catalog(spark, data_dir).read_seeds(urls), site))
    videos = keep(
        drop_failed(harvester.land_videos(harvester.land_entries(routed_seeds))).select(
            *VIDEO_KEY
        )
    )
    harvester.land_captions(videos)
    harvester.land_streams(videos)
    harvester.land_audio(get_uncaptioned_videos(landed))
    return harvester.calls.log().drop("is_open", "n_attempts")


def failed_calls(
    spark: SparkSession, landing_dir: str, *, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """List harvest calls that failed at least once, to show whether a rerun would help.

    Each row has `step`, `subject`, `n_attempts`, the last `fetch_error` and a `status`: `recovered`
    if the call later succeeded, `final` if the site rejected it, `open` if the next run would retry
    it, or `given_up` if a retry would exceed `max_attempts`.
    """
    calls = CallRecords(Catalog(spark, landing_dir)).log()
    status = (
        F.when(F.isnull("fetch_error"), "recovered")
        .when(~F.col("is_open"), "final")
        .when(F.col("n_attempts") < max_attempts, "open")
        .otherwise("given_up")
    )
    failures = calls.where("fetch_error is not null or n_attempts > 1")
    return failures.select(
        "step", "subject", status.alias("status"), "n_attempts", "fetch_error"
    )
