"""Full-text search, keyword extraction and term frequencies over transcripts."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.text import (
    explode_non_empty,
    lead_summary,
    normalize_whitespace,
    terms,
)
from reelbook.operators.captions import get_leading_words
from reelbook.operators.ranking import top_n_per_group
from reelbook.operators.terms import tokenize_query, count_terms, compute_tf_idf
from reelbook.operators.transcripts import get_transcript_passages
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.contenders import contenders
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep, keeps_only_result

EXAMPLE_SEARCH = "belora mirado kenuva"

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


@keeps_only_result
def transcript_search(
    spark: SparkSession,
    data_dir: str,
    *,
    words: str = EXAMPLE_SEARCH,
    load_model: SpeechLoader = load_stand_in,
    top: int = 100,
) -> DataFrame:
    """Return the `top` videos whose full transcripts best match `words`, ranked by BM25."""
    catalog = Catalog(spark, data_dir)
    query_terms = list(dict.fromkeys(tokenize_query(spark, words)))
    passages = get_transcript_passages(catalog, load_model)
    sort_cols = [F.desc("score"), *VIDEO_KEY]
    top_scores = _bm25(passages, query_terms).orderBy(*sort_cols).limit(top)
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    hits = keep(top_scores.select(*VIDEO_KEY, rank.alias("place"), "score"))

    hit_passages = passages.join(hits, VIDEO_KEY, "left_semi")
    normalized = hit_passages.withColumn(
        "text", explode_non_empty(normalize_whitespace(F.col("text")))
    )
    enriched_hits = hits.join(catalog["videos"], VIDEO_KEY).join(
        get_leading_words(normalized, VIDEO_KEY, "passage_no"), VIDEO_KEY
    )
    summary = lead_summary(F.col("text"))
    return enriched_hits.select(
        *hits.columns, F.col("title").alias("Title"), summary.alias("Summary")
    )


@keeps_only_result
def transcript_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    top: int = 5,
) -> DataFrame:
    """Return the `top` keywords of each video's transcript, ranked by TF-IDF."""
    weights = compute_tf_idf(
        get_transcript_passages(Catalog(spark, data_dir), load_model)
    )
    # Prune to the top candidates within each batch to reduce the input to the final sort.
    candidates = weights.mapInArrow(
        partial(contenders, "video_id", "score", top), weights.schema
    )
    keywords = top_n_per_group(candidates, VIDEO_KEY, [F.desc("score"), "term"], top)
    return keywords.select(*VIDEO_KEY, "term", "place", "n_uses", "n_videos", "score")


@keeps_only_result
def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: SpeechLoader = load_stand_in,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find terms with relative frequency >= `min_share` in each caption language and in speech.

    Map-side aggregation means only term counts are shuffled, not the full text. That makes it
    cheap enough to compute exact counts.
    """
    passages = get_transcript_passages(Catalog(spark, data_dir), load_model)
    counts = keep(count_terms(passages, "outcome"))
    totals = counts.groupBy("outcome").agg(F.sum("n_uses").alias("n_total"))
    # Small enough to broadcast: one row per preferred language and one for speech.
    counts_with_totals = counts.join(F.broadcast(totals), "outcome")
    return counts_with_totals.where(F.col("n_uses") >= F.col("n_total") * min_share)


def _bm25(passages: DataFrame, query_terms: list[str]) -> DataFrame:
    """Compute the BM25 `score` of every video whose transcript contains a query term."""
    tf_cols = [f"uses_{index}" for index in range(len(query_terms))]
    tokens = passages.select(*VIDEO_KEY, F.explode(terms(F.col("text"))).alias("term"))
    tf_aggs = (F.count_if(F.col("term") == term) for term in query_terms)
    documents = keep(
        tokens.groupBy(*VIDEO_KEY)
        .agg(F.count("*"), *tf_aggs)
        .toDF(*VIDEO_KEY, "length", *tf_cols)
    )
    n_documents, mean_length, *doc_freqs = documents.agg(
        F.count("*"),
        F.avg("length"),
        *(F.count_if(F.col(tf_col) > 0) for tf_col in tf_cols),
    ).first()

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_length)
    score = F.lit(0.0)
    for tf_col, doc_freq in zip(tf_cols, doc_freqs, strict=True):
        idf = math.log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
        score += idf * (BM25_K1 + 1) * F.col(tf_col) / (F.col(tf_col) + length_norm)
    return documents.select(*VIDEO_KEY, score.alias("score")).where("score > 0")
