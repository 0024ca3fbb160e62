"""Select audio streams and transcribe them."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelbook.operators.joins import bloom_prefilter
from reelbook.operators.models import run_model
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import STREAM_KEY, VIDEO_KEY
from reelbook.workers.speech import (
    DOWNLOAD_FAILED,
    RESULT_COLUMNS,
    SpeechLoader,
    load_stand_in,
    recognize_batches,
)
from reelbook.workspace import materialize_narrow

SPEECH = "speech"
NO_AUDIO_STREAM = "no_audio_stream"


class StandInModelWarning(UserWarning):
    """Issued when a job uses the stub speech model, which cannot transcribe real audio."""


def pick_audio_stream(streams: DataFrame) -> DataFrame:
    """Return the `stream_no` and `size_bytes` of each video's first audio-only stream."""
    return (
        streams.where("audio_only")
        .groupBy(*VIDEO_KEY)
        .agg(
            F.min("stream_no").alias("stream_no"),
            F.min_by("size_bytes", "stream_no").alias("size_bytes"),
        )
    )


def transcribe_audio(
    audio: DataFrame,
    load_model: SpeechLoader,
    selected_streams: DataFrame | None = None,
) -> DataFrame:
    """Transcribe `audio`, replacing `content` with its size `n_bytes` and either `text` or `error`
    and `model_error`. If `selected_streams` is given, only those are transcribed, once each.

    Inference is expensive relative to the input size, so files are repartitioned across all shuffle
    partitions. Stream selection and deduplication reuse that shuffle. The model reruns whenever
    the result is evaluated, so materialize the result before reading it more than once.
    """
    files = (
        _spread(audio)
        if selected_streams is None
        else _join_audio_files(audio, selected_streams, "inner")
    )
    return _transcribe_files(files, load_model)


def recognize_videos(
    videos: DataFrame, catalog: Catalog, load_model: SpeechLoader
) -> DataFrame:
    """Transcribe each video's first audio-only stream. `text` is set when `outcome` is `speech`.

    Streams are selected by metadata, so only the selected files are passed to the model. Model
    failures are recorded in `model_error`. Bucketed audio is transcribed without a shuffle.
    """
    bucketed_streams = catalog.bucketed("media_streams")
    streams = pick_audio_stream(
        bucketed_streams.having(videos)
        if bucketed_streams
        else catalog["media_streams"]
    )
    selected_streams = materialize_narrow(
        videos.select(*VIDEO_KEY).join(streams.select(*STREAM_KEY), VIDEO_KEY, "left")
    )
    if audio := catalog.bucketed("audio"):
        transcribed = selected_streams.join(
            _transcribe_files(audio.having(selected_streams), load_model),
            STREAM_KEY,
            "left",
        )
    else:
        transcribed = _transcribe_files(
            _join_audio_files(catalog["audio"], selected_streams, "left"), load_model
        )
    outcome = (
        F.when(F.isnull("stream_no"), NO_AUDIO_STREAM)
        .when(F.isnotnull("text"), SPEECH)
        .otherwise(F.coalesce("error", F.lit(DOWNLOAD_FAILED)))
    )
    return transcribed.select(
        *VIDEO_KEY, outcome.alias("outcome"), "model_error", "n_bytes", "text"
    )


def _spread(streams: DataFrame) -> DataFrame:
    return streams.repartition(SHUFFLE_PARTITIONS.of(streams), *STREAM_KEY)


def _join_audio_files(
    audio: DataFrame, selected_streams: DataFrame, how: str
) -> DataFrame:
    files = _spread(bloom_prefilter(audio, selected_streams, STREAM_KEY)).hint("merge")
    return (
        _spread(selected_streams.select(*STREAM_KEY))
        .join(files, STREAM_KEY, how)
        .dropDuplicates(STREAM_KEY)
    )


def _transcribe_files(files: DataFrame, load_model: SpeechLoader) -> DataFrame:
    if load_model is load_stand_in:
        message = "The stand-in speech model fails on all real audio; pass a load_model"
        warnings.warn(message, StandInModelWarning, stacklevel=1)
    files = files.withColumn("n_bytes", F.nullifzero(F.length("content")).cast("long"))
    result_fields = (StructField(name, StringType()) for name in RESULT_COLUMNS)
    schema = StructType([*files.drop("content").schema, *result_fields])
    return run_model(files, recognize_batches, load_model, schema)
