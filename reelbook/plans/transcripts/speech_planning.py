"""Plan the workload for speech recognition, the most expensive step, before any model runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.operators.captions import get_track_passages
from reelbook.operators.joins import lookup
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.operators.speech import pick_audio_stream
from reelbook.operators.transcripts import get_queued_streams, get_uncaptioned_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import STREAM_KEY, TRACK_KEY, VIDEO_KEY
from reelbook.workspace import keep


def transcription_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that have no caption text, with the audio stream to download for each.

    A video without an audio-only stream stays in the queue, with a null `stream_no`.
    """
    catalog = Catalog(spark, data_dir)
    streams = pick_audio_stream(catalog["media_streams"])
    queue = get_uncaptioned_videos(catalog).join(streams, VIDEO_KEY, "left")
    return queue.select(*VIDEO_KEY, "reason", "stream_no", "size_bytes", "length_s")


def transcription_batches(
    spark: SparkSession, data_dir: str, *, batch_seconds: int = 36_000
) -> DataFrame:
    """Split the queue into numbered batches of about `batch_seconds` of audio, most viewed first.

    Videos are assigned by start offset and never split, so a batch may exceed the target duration.
    """
    queue = get_queued_streams(Catalog(spark, data_dir)).select(
        *STREAM_KEY,
        _length_or_zero().alias("seconds"),
        F.isnull("view_count").alias("views_unknown"),
        F.bitwise_not("view_count").alias("most_viewed"),
    )
    ordered_queue = Sequences.by_range(
        keep(queue), [], ["views_unknown", "most_viewed", *VIDEO_KEY]
    )
    with_offsets = ordered_queue.scan(offset_s=sum_before(F.col("seconds"))).rows
    batch_no = quotient(F.col("offset_s"), batch_seconds)
    return with_offsets.select(
        *STREAM_KEY, "seconds", "offset_s", batch_no.alias("batch_no")
    )


def caption_language_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much transcription each unused caption language would save as a fallback.

    `n_videos` counts the videos needing transcription that have caption text in the language.
    `n_sole` counts those for which it is the only available fallback.
    """
    catalog = Catalog(spark, data_dir)
    uncaptioned = keep(
        get_uncaptioned_videos(catalog).select(
            *VIDEO_KEY, _length_or_zero().alias("seconds")
        )
    )
    tracks = lookup(catalog["caption_tracks"], uncaptioned, VIDEO_KEY, "left_semi")
    cues = catalog.narrowed_to(uncaptioned)["caption_cues"]
    fallback_tracks = keep(
        get_track_passages(tracks, cues).select(*TRACK_KEY).distinct()
    )
    videos = (
        fallback_tracks.groupBy(*VIDEO_KEY)
        .agg(F.count("*").alias("n_spare"))
        .join(uncaptioned, VIDEO_KEY)
    )
    by_language = lookup(fallback_tracks, videos, VIDEO_KEY).groupBy("lang_code")
    return by_language.agg(
        F.count("*").alias("n_videos"),
        F.count_if(F.col("n_spare") == 1).alias("n_sole"),
        F.sum("seconds").alias("saved_seconds"),
    )


def audit_audio_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile downloaded audio with the queue to find what to fetch and what can be deleted.

    A queued stream is `ready`, `failed` if its download is null or empty, or `missing`. Any other
    download is `unneeded`. `n_bytes` is the size of the stored content.
    """
    catalog = Catalog(spark, data_dir)
    n_bytes = F.zeroifnull(F.length("content")).cast("long").alias("n_bytes")
    status = (
        F.when(F.isnull("reason"), "unneeded")
        .when(F.isnull("n_bytes"), "missing")
        .when(F.col("n_bytes") == 0, "failed")
        .otherwise("ready")
    )
    joined = get_queued_streams(catalog).join(
        catalog["audio"].select(*STREAM_KEY, n_bytes), STREAM_KEY, "full"
    )
    return joined.select(*STREAM_KEY, status.alias("status"), "n_bytes")


def _length_or_zero() -> Column:
    """Return the video length, treating null and negative values as 0."""
    return F.greatest("length_s", F.lit(0))
