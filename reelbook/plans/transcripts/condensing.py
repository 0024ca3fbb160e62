"""Summarize full transcripts with a language model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import quotient
from reelbook.functions.text import join_in_order, normalize_whitespace
from reelbook.operators.joins import lookup
from reelbook.operators.models import run_model
from reelbook.operators.sequences import rechunk_arrays
from reelbook.operators.transcripts import get_transcript_passages
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workers.summarizer import (
    SummarizerLoader,
    load_extractive,
    summarize_batches,
)
from reelbook.workspace import frees_scratch, keep, resolve_new_output_path, write_table

_CHUNK_SCHEMA = (
    "video_id string, chunk_no bigint, last_chunk_no bigint, n_words bigint, text string,"
    " model_error string"
)


@frees_scratch
def model_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    load_summarizer: SummarizerLoader = load_extractive,
    load_model: SpeechLoader = load_stand_in,
    summary_words: int = 30,
    context_words: int = 1500,
    output: str | None = None,
) -> DataFrame:
    """Summarize each readable video's full transcript in about `summary_words` words.

    `n_words` is the transcript's word count. When `Summary` is null, `error` is `no_transcript`
    (see `outcome`), `no_words` or `summarizer_failed` (the cause is stored in `model_error`).
    """
    output = resolve_new_output_path(spark, output, "model_summaries")
    passages = get_transcript_passages(Catalog(spark, data_dir), load_model)
    summaries = summarize_hierarchically(
        passages, load_summarizer, summary_words, context_words
    )
    passage_counts = passages.groupBy(*VIDEO_KEY, "outcome").agg(
        F.count("text").alias("n_passages")
    )
    error = (
        F.when(F.col("n_passages") == 0, "no_transcript")
        .when(F.isnull("n_words"), "no_words")
        .when(F.isnull("text"), "summarizer_failed")
    )
    results = passage_counts.join(summaries, VIDEO_KEY, "left").select(
        *VIDEO_KEY,
        "outcome",
        F.zeroifnull("n_words").alias("n_words"),
        F.col("text").alias("Summary"),
        error.alias("error"),
        "model_error",
    )
    return write_table(results, output).drop("model_error")


def summarize_hierarchically(
    passages: DataFrame,
    load_summarizer: SummarizerLoader,
    summary_words: int,
    context_words: int,
) -> DataFrame:
    """Return `n_words` and either a summary `text` or a `model_error` per non-empty transcript.

    Each transcript is split into chunks that fit the model's context window. The chunks are
    summarized in parallel and their summaries merged into new chunks, repeating until one remains.
    The model therefore processes every word without exceeding its context window.
    """
    summaries_per_chunk = context_words // summary_words
    if summaries_per_chunk < 2:
        raise ValueError("context_words must be at least twice summary_words")
    summarize = partial(summarize_batches, summary_words)

    chunks = _build_initial_chunks(passages, context_words)
    final_summaries = []
    while True:
        repartitioned = chunks.repartition(
            SHUFFLE_PARTITIONS.of(chunks), *VIDEO_KEY, "chunk_no"
        )
        summaries = keep(
            run_model(repartitioned, summarize, load_summarizer, _CHUNK_SCHEMA)
        )
        final_summaries.append(summaries.where("last_chunk_no = 0"))
        partial_summaries = summaries.where("last_chunk_no > 0")
        if partial_summaries.isEmpty():
            return reduce(DataFrame.union, final_summaries).drop(
                "chunk_no", "last_chunk_no"
            )
        chunks = _merge_chunk_summaries(partial_summaries, summaries_per_chunk)


def _build_initial_chunks(passages: DataFrame, chunk_size: int) -> DataFrame:
    words = F.array_remove(F.split(normalize_whitespace(F.col("text")), " "), "")
    chunks = keep(
        rechunk_arrays(
            passages.withColumn("words", words), "video_id", "words", chunk_size
        )
    )
    last_chunks = chunks.groupBy(*VIDEO_KEY).agg(
        F.max("strip_no").alias("last_chunk_no")
    )
    return lookup(chunks, last_chunks, VIDEO_KEY).select(
        *VIDEO_KEY,
        F.col("strip_no").alias("chunk_no"),
        "last_chunk_no",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", " ").alias("text"),
        F.lit(None).cast("string").alias("model_error"),
    )


def _merge_chunk_summaries(summaries: DataFrame, summaries_per_chunk: int) -> DataFrame:
    chunk_keys = (
        quotient(F.col(c), summaries_per_chunk).alias(c)
        for c in ("chunk_no", "last_chunk_no")
    )
    text = join_in_order(F.col("text"), F.col("chunk_no"), " ")
    return summaries.groupBy(*VIDEO_KEY, *chunk_keys).agg(
        F.sum("n_words").alias("n_words"),
        F.when(F.every(F.isnotnull("text")), text).alias("text"),
        F.min("model_error").alias("model_error"),
    )
