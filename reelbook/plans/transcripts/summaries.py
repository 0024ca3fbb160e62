"""Build transcripts and their lead summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import (
    DEFAULT_SITE,
    VIDEO_OR_UNKNOWN,
    Site,
    classify_url,
    linked_video_id,
)
from reelbook.operators import transcripts
from reelbook.operators.captions import concat_passages
from reelbook.operators.metadata import drop_failed, failure_reason, lookup_video
from reelbook.sources.catalog import Catalog, Urls
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import (
    frees_scratch,
    keep,
    resolve_new_output_path,
    run_concurrently,
    write_table,
)


@frees_scratch
def resolve_transcript(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Build the full transcript of every readable video and record its source or failure reason.

    Outcomes are defined in `reelbook.operators.transcripts`; failed videos have a null transcript.
    """
    output = resolve_new_output_path(spark, output, "transcripts")
    passages = transcripts.get_transcript_passages(Catalog(spark, data_dir), load_model)
    full_transcripts = concat_passages(
        passages.where(F.isnotnull("text")), [*VIDEO_KEY, "outcome"]
    )
    failed = passages.where(F.isnull("text")).select(*full_transcripts.columns)
    resolved = full_transcripts.union(failed).withColumnRenamed("text", "transcript")
    return write_table(resolved, output)


@frees_scratch
def summarize_videos(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Summarize every readable video using the first 30 words of its caption or transcribed audio.

    A video without a transcript has a null summary, and the reason is written to `<output>_errors`.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_new_output_path(spark, output, "summaries")
    summaries = transcripts.summarize_videos(
        drop_failed(catalog["videos"]), catalog, load_model
    )
    errors = summaries.where(F.isnull("Summary")).drop("Summary")
    output_df, _ = run_concurrently(
        spark,
        lambda: write_table(summaries.select(*VIDEO_KEY, "Summary"), output),
        lambda: write_table(errors, f"{output}_errors"),
    )
    return output_df


def summarize_video_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    urls: Urls = None,
    site: Site = DEFAULT_SITE,
    load_model: SpeechLoader = load_stand_in,
) -> DataFrame:
    """Return the video title and summary for each requested watch link or short link.

    The status is `ok`, `not_found` or `fetch_failed`. Only the requested videos are summarized.
    """
    catalog = Catalog(spark, data_dir)
    url = F.col("url")
    links = catalog.read_seeds(urls).where(classify_url(url, site) == VIDEO_OR_UNKNOWN)
    requests = links.select("request_id", linked_video_id(url).alias("video_id"))
    requests = keep(requests.distinct())

    videos = keep(catalog.having("videos", requests))
    readable = drop_failed(videos)
    summaries = transcripts.summarize_videos(
        readable, catalog.narrowed_to(readable), load_model
    )
    return lookup_video(requests, videos.join(summaries, VIDEO_KEY, "left")).select(
        "request_id",
        F.when(F.isnotnull("watch_url"), F.col("video_id")).alias("video_id"),
        F.coalesce(failure_reason(required=()), F.lit("ok")).alias("status"),
        F.when(F.isnull("fetch_error"), F.col("title")).alias("Title"),
        "Summary",
    )
