"""Compute term frequencies and TF-IDF scores for transcripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.text import terms
from reelbook.operators.joins import (
    lookup_with_hot_key_broadcast,
    bloom_prefilter,
    bloom_rejected_rows,
)
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.term_uses import TERM_COUNTS_SCHEMA, count_uses
from reelbook.workspace import keep, materialize_with_count


def tokenize_query(spark: SparkSession, text: str) -> list[str]:
    """Tokenize a search query with the same expression used to tokenize the data."""
    tokens = spark.range(1, numPartitions=1).select(terms(F.lit(text))).first()[0]
    if not tokens:
        raise ValueError(f"There is no term to search for in {text!r}")
    return tokens


def count_terms(passages: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences (`n_uses`) of each `term` in the passage `text`, grouped by `keys`."""
    tokens = passages.select(*keys, F.explode(terms(F.col("text"))).alias("term"))
    return tokens.groupBy(*keys, "term").agg(F.count("*").alias("n_uses"))


def compute_tf_idf(passages: DataFrame) -> DataFrame:
    """Compute `n_uses`, document frequency `n_videos` and TF-IDF `score` per video and term.

    Terms are pre-aggregated per passage. Most videos have a single passage, so their rows are never
    shuffled and stay colocated, which lets downstream aggregations by video reduce them map-side.
    """
    tokenized = passages.select(*VIDEO_KEY, terms(F.col("text")).alias("terms"))
    partial_counts = keep(tokenized.mapInArrow(count_uses, TERM_COUNTS_SCHEMA))
    videos, n_documents = materialize_with_count(
        partial_counts.where("is_first").groupBy(*VIDEO_KEY).count()
    )
    partial_counts = partial_counts.drop("is_first")
    multi_passage = videos.where("count > 1")
    merged_counts = bloom_prefilter(partial_counts, multi_passage, VIDEO_KEY).groupBy(
        *VIDEO_KEY, "term"
    )
    merged_counts = keep(merged_counts.agg(F.sum("n_uses").alias("n_uses")))
    term_freqs = bloom_rejected_rows(
        partial_counts, multi_passage, VIDEO_KEY
    ).unionByName(merged_counts)

    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("n_videos"))
    score = F.col("n_uses") * F.log(n_documents / F.col("n_videos"))
    return lookup_with_hot_key_broadcast(
        term_freqs, doc_freqs, ["term"], "n_videos"
    ).withColumn("score", score)
