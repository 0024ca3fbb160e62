"""Streaming jobs that incrementally update summaries from caption cues and audio."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.functions.subrip import clean_subtitle
from reelbook.functions.text import SUMMARY_WORDS, first_words, lead_summary, word_count
from reelbook.operators.speech import transcribe_audio
from reelbook.operators.transcripts import get_queued_streams
from reelbook.sources.catalog import Catalog
from reelbook.sources.lookup_tables import KeyedLookupTable, LookupTable
from reelbook.sources.schemas import STREAM_KEY, TRACK_KEY
from reelbook.streaming.feed import LANDED_FILES, Feed
from reelbook.workers import stream_states
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep, resolve_output_path

_TRACKS_SCHEMA = (
    f"video_id string, lang_code string, {stream_states.TRACK_STATE_SCHEMA}"
)
_SPEECH_SCHEMA = "video_id string, stream_no bigint, Summary string, error string, model_error string"


def stream_caption_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    output: str | None = None,
) -> DataFrame:
    """Maintain a summary of each caption track as its cues arrive, possibly out of order.

    The `opening` column stores the few cues that contribute to a track's summary. That is enough
    to recompute it when an early cue arrives late, regardless of the broadcast's length. Each
    batch reads only the table buckets that contain its tracks.
    """
    output = resolve_output_path(spark, output, "caption_summaries")
    table = KeyedLookupTable(
        spark, output, f"{_TRACKS_SCHEMA}, Summary string", TRACK_KEY
    )
    schema = StructType.fromDDL(_TRACKS_SCHEMA)
    combine = partial(
        stream_states.combine_cues, SUMMARY_WORDS, to_arrow_schema(schema)
    )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        incoming_df = keep(batch_df.mapInArrow(combine, schema))
        existing_df = table.read(matching=incoming_df.select(*TRACK_KEY)).drop(
            "Summary"
        )
        table.upsert(batch_id, _merge_tracks(incoming_df.unionByName(existing_df)))

    cues_df = feed.read(Catalog(spark, data_dir), "caption_cues").drop("start_ms")
    feed.run(
        cues_df.withColumn("text", first_words(clean_subtitle(F.col("text")))),
        output,
        write_batch,
    )
    return table.read().drop("opening")


def stream_transcription(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LANDED_FILES,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Transcribe and summarize videos that have no caption text, as their audio arrives.

    The queue of streams to transcribe is built on the first run and stored in `<output>_queue`.
    Only queued streams without a stored result are sent to the model. Each batch reads only the
    queue and result buckets that contain its streams.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "speech_summaries")
    results = LookupTable(spark, output, _SPEECH_SCHEMA, STREAM_KEY)
    queue = LookupTable(
        spark, f"{output}_queue", "video_id string, stream_no bigint", STREAM_KEY
    )
    if not queue.commits():
        queue.append(0, get_queued_streams(catalog))

    def write_batch(batch_id: int, audio_df: DataFrame) -> None:
        queued_df = keep(queue.read(matching=keep(audio_df.select(*STREAM_KEY))))
        transcripts_df = transcribe_audio(
            audio_df, load_model, keep(results.lacking(queued_df))
        )
        results.append(
            batch_id, transcripts_df.withColumn("Summary", lead_summary(F.col("text")))
        )

    feed.run(feed.read(catalog, "audio"), output, write_batch)
    return results.read().drop("model_error")


def _merge_tracks(partials_df: DataFrame) -> DataFrame:
    """Merge partial cue aggregates into one row per track and compute its `Summary`."""
    tracks_df = partials_df.groupBy(*TRACK_KEY).agg(
        F.max("last_cue_no").alias("last_cue_no"),
        F.max("last_end_ms").alias("last_end_ms"),
        _leading_cues(F.flatten(F.collect_list("opening"))).alias("opening"),
    )
    summary = lead_summary(F.array_join("opening.text", " "))
    return tracks_df.withColumn("Summary", F.when(F.size("opening") > 0, summary))


def _leading_cues(cues: Column) -> Column:
    """Sort and deduplicate `cues`, keeping only those needed to reach the summary's word limit."""

    def append_if_needed(acc: Column, cue: Column) -> Column:
        is_needed = (acc.n_words < SUMMARY_WORDS) & ~F.array_contains(acc.cues, cue)
        updated_acc = F.struct(
            F.array_append(acc.cues, cue).alias("cues"),
            (acc.n_words + word_count(cue.text)).alias("n_words"),
        )
        return F.when(is_needed, updated_acc).otherwise(acc)

    empty_cues = F.array().cast(stream_states.CUES_TYPE)
    initial_acc = F.struct(empty_cues.alias("cues"), F.lit(0).alias("n_words"))
    return F.aggregate(F.sort_array(cues), initial_acc, append_if_needed).cues
