"""Build the report as a persisted table, resuming after an interrupted run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators.report_store import ReportStore
from reelbook.operators.reports import get_reportable_videos
from reelbook.operators.routing import get_requested_entries, route_seeds
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.stored_tables import AppendTable
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import frees_scratch, resolve_output_path

_PORTIONS_SCHEMA = "request_id bigint, url string, source_type string, collection_key string, portion bigint"


@frees_scratch
def report_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
    portions: int = 4,
) -> DataFrame:
    """Write the rows of `video_report` to a table in `output`, one portion at a time.

    When rerun on the same `output`, the job skips completed portions, overwrites partial writes
    and never transcribes the same audio twice. Rerunning a completed job is a no-op.
    """
    catalog = Catalog(spark, data_dir)
    store = ReportStore(
        catalog, resolve_output_path(spark, output, "stored_report"), load_model
    )
    routed_requests = route_seeds(catalog.read_seeds(urls), site)
    for portion_id, requests in plan_portions(store, routed_requests, portions).items():
        store.add_portion(portion_id, requests)
    return store.report.read()


def plan_portions(
    store: ReportStore, requests: DataFrame, portions: int
) -> dict[int, DataFrame]:
    """Prepare the store and hash-partition the routed `requests` into numbered portions.

    The assignment is persisted on the first run and reused afterwards, so neither newly arrived
    requests nor a different portion count can move a request out of a completed portion.
    """
    if portions < 1:
        raise ValueError("portions must be at least 1")
    catalog = store.catalog
    plan_table = AppendTable(
        catalog.spark, f"{store.folder}/requests", _PORTIONS_SCHEMA
    )
    portion = F.pmod(F.xxhash64("request_id"), F.lit(portions))
    plan_table.append(
        0, requests.withColumn("portion", portion).sortWithinPartitions("portion")
    )

    plan = plan_table.read()
    entries = get_requested_entries(plan, catalog)
    store.prepare(get_reportable_videos(entries, catalog["videos"]))
    portion_ids = plan.agg(F.collect_set("portion")).first()[0]
    return {
        portion_id: plan.where(F.col("portion") == portion_id)
        for portion_id in sorted(portion_ids)
    }
