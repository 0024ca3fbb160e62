"""Report jobs that first ingest their input from the site or from downloaded audio files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import DEFAULT_SITE, Site
from reelbook.operators import reports, transcripts
from reelbook.operators.harvesting import MAX_ATTEMPTS, Harvester
from reelbook.operators.metadata import filter_reportable
from reelbook.operators.routing import route_seeds
from reelbook.sources.audio_files import read_audio_files
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.csv_exports import write_export_errors, write_report_file
from reelbook.sources.schemas import COLLECTION_KEY, REQUESTED_ENTRY_KEY, VIDEO_KEY
from reelbook.workers.site_client import Connection, SiteClient
from reelbook.workers.speech import SpeechLoader
from reelbook.workspace import (
    keep,
    materialize_with_cleanup,
    resolve_new_output_path,
    resolve_output_path,
    write_table,
)


def url_to_report(
    spark: SparkSession,
    landing_dir: str,
    *,
    url: str,
    open_client: Callable[[], SiteClient],
    load_model: SpeechLoader,
    site: Site = DEFAULT_SITE,
    output: str | None = None,
    connections: int | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Fetch one playlist or channel from the site and write its report as one CSV file in `output`.

    Fetches only what the report needs: each video's preferred caption, plus its streams and audio
    if that yields no text. Responses are landed in `landing_dir`, so an interrupted run can resume,
    and calls with transient failures are attempted in up to `max_attempts` runs. Shows the first
    rows and writes every failure and its message to `<output>_errors`. No CSV is written if the
    report is empty, such as for an unsupported URL.
    """
    catalog = Catalog(spark, landing_dir)
    routed = route_seeds(catalog.read_seeds([url]), site)
    if routed.isEmpty():
        schema = f"{reports.REPORT_SCHEMA}, outcome string"
        return spark.createDataFrame([], schema).drop("request_id")

    output = resolve_output_path(spark, output, "report")
    harvester = Harvester(
        catalog, Connection(open_client), connections, max_attempts=max_attempts
    )
    enriched = materialize_with_cleanup(
        spark, lambda: _describe_from_site(harvester, catalog, routed, load_model)
    )
    collection_errors = routed.join(
        harvester.calls.failures("entries"), COLLECTION_KEY
    ).selectExpr(
        "'collection' as stage",
        "url",
        "'fetch_failed' as reason",
        "fetch_error as message",
    )
    entry_errors = reports.get_entry_errors(enriched, "item_no")
    write_export_errors(
        entry_errors.unionByName(collection_errors, allowMissingColumns=True), output
    )

    report = reports.project_report(enriched, "item_no", also=["outcome"])
    if not report.isEmpty():
        reports.show(report, ["item_no"])
        write_report_file(report, output)
    return report


def report_from_audio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    audio_dir: str,
    load_model: SpeechLoader,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    audio_table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest a directory of audio files into the new table `audio_table` and run `video_report` on it.

    If written to `<data_dir>/audio.parquet`, the table is also available to all other jobs. Each
    returned row includes the summary `outcome`, the model's input size as `n_bytes`, and the
    `message` of any caption or model error.
    """
    audio_table = resolve_new_output_path(spark, audio_table, "audio.parquet")
    write_table(read_audio_files(spark, audio_dir), audio_table)
    catalog = Catalog(spark, data_dir, audio_path=audio_table)
    routed = keep(route_seeds(catalog.read_seeds(urls), site))
    results = reports.serve_requests(routed, catalog, load_model)
    reports.export_report(routed, results, resolve_output_path(spark, output, "report"))
    with_messages = results.withColumn("message", F.coalesce("message", "model_error"))
    return reports.project_report(
        with_messages, *REQUESTED_ENTRY_KEY, also=["outcome", "n_bytes", "message"]
    )


def _describe_from_site(
    harvester: Harvester, catalog: Catalog, routed: DataFrame, load_model: SpeechLoader
) -> DataFrame:
    entries = keep(harvester.land_entries(routed))
    videos = keep(harvester.land_videos(entries))
    harvester.land_captions(filter_reportable(videos), only_preferred=True)
    captions = keep(transcripts.caption_summaries(filter_reportable(videos), catalog))

    to_transcribe = transcripts.needs_transcription(captions)
    harvester.land_streams(to_transcribe)
    harvester.land_audio(to_transcribe)
    failures = harvester.calls.failures("audio").drop("stream_no")
    failures = failures.union(harvester.calls.failures("streams"))
    speech = keep(
        transcripts.speech_summaries(to_transcribe, catalog, load_model)
    ).drop("message")
    speech_with_messages = speech.join(
        failures.toDF(*VIDEO_KEY, "message"), VIDEO_KEY, "left"
    )
    summaries = transcripts.with_speech_fallback(captions, speech_with_messages)
    return reports.attach_descriptions(entries, videos, summaries)
