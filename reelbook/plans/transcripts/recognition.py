"""Run a speech recognition model and evaluate it against captions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.text import terms
from reelbook.operators import speech
from reelbook.operators.alignment import edit_distances
from reelbook.operators.joins import lookup
from reelbook.operators.metadata import drop_failed
from reelbook.operators.transcripts import get_caption_passages, get_uncaptioned_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import STREAM_KEY, VIDEO_KEY
from reelbook.sources.stored_tables import KeyedTable
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import (
    frees_scratch,
    keep,
    resolve_new_output_path,
    resolve_output_path,
    write_table,
)


def transcribe_audio(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Transcribe all downloaded audio and write one transcript or error per file.

    The output table also records the model's failure reason in `model_error`.
    """
    output = resolve_new_output_path(spark, output, "speech")
    results = speech.transcribe_audio(Catalog(spark, data_dir)["audio"], load_model)
    return write_table(results, output).drop("n_bytes", "model_error")


@frees_scratch
def speech_recognition(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    output: str | None = None,
) -> DataFrame:
    """Incrementally transcribe videos that have no caption text and upsert the results.

    For real audio, pass `reelbook.workers.speech.load_whisper` or another pretrained model. A rerun
    on the same `output` keeps successful transcripts and processes only new and failed videos,
    which backfills late-arriving downloads.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "recognized_speech")
    schema = "video_id string, outcome string, text string, model_error string"
    table = KeyedTable(spark, output, schema, VIDEO_KEY)
    transcribed = table.read().where(F.col("outcome") == speech.SPEECH)
    pending = keep(
        get_uncaptioned_videos(catalog)
        .select(*VIDEO_KEY)
        .join(transcribed, VIDEO_KEY, "left_anti")
    )
    results = speech.recognize_videos(pending, catalog, load_model)
    table.upsert(table.next_commit(), results)
    return table.read().drop("model_error")


def speech_word_error_rate(
    spark: SparkSession, data_dir: str, *, load_model: SpeechLoader = load_stand_in
) -> DataFrame:
    """Compute the speech model's word error rate on videos that have both a caption and audio.

    `edits` is the exact number of term insertions, deletions and substitutions between the full
    caption and the full model output. `error_rate` is `edits` divided by the caption's term count.
    """
    catalog = Catalog(spark, data_dir)
    streams = speech.pick_audio_stream(catalog["media_streams"])
    downloaded = streams.join(catalog["audio"], STREAM_KEY, "left_semi").select(
        *VIDEO_KEY
    )
    videos = keep(
        downloaded.join(drop_failed(catalog["videos"]), VIDEO_KEY, "left_semi")
    )
    captions = keep(get_caption_passages(videos, catalog.narrowed_to(videos)))
    languages = captions.select(
        *VIDEO_KEY, F.col("outcome").alias("lang_code")
    ).distinct()

    hypotheses = speech.recognize_videos(languages, catalog, load_model)
    hypotheses = (
        keep(hypotheses).dropna(subset="text").withColumn("passage_no", F.lit(0))
    )
    references = lookup(captions, hypotheses.select(*VIDEO_KEY), VIDEO_KEY, "left_semi")
    ref_terms, hyp_terms = (
        df.withColumn("terms", terms(F.col("text"))) for df in (references, hypotheses)
    )
    distances = languages.join(
        edit_distances(ref_terms, hyp_terms, "video_id"), VIDEO_KEY
    )
    return distances.select(
        *languages.columns,
        F.col("n_source").alias("n_caption_terms"),
        F.col("n_target").alias("n_speech_terms"),
        "edits",
        (F.col("edits") / F.col("n_source")).alias("error_rate"),
    )
