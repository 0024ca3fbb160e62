"""Cluster English captions into topics using k-means with cosine similarity on TF-IDF vectors.

Weights are fixed-point integers and seeds are selected by content hash, so results are
deterministic across runs and Spark clusters. MLlib's k-means depends on input partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.text import collect_in_order
from reelbook.operators.joins import lookup, lookup_with_hot_key_broadcast
from reelbook.operators.metadata import drop_failed
from reelbook.operators.ranking import top_n_per_group
from reelbook.operators.terms import compute_tf_idf
from reelbook.operators.transcripts import get_caption_passages
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workspace import run_iterations, keep, keeps_only_result

ENGLISH = ("en", "a.en")

# Number of terms in a topic label.
LABEL_TERMS = 10

# L2 norm to which each transcript's weight vector is scaled.
FIXED_POINT_SCALE = 10_000


@keeps_only_result
def transcript_topics(
    spark: SparkSession, data_dir: str, *, n_topics: int = 12, steps: int = 3
) -> DataFrame:
    """Cluster videos with an English caption into `n_topics` topics for browsing by subject.

    `topic_terms` lists the topic's top terms in descending order of total weight.
    """
    if not 1 <= n_topics <= 1000 or steps < 1:
        raise ValueError("n_topics must be from 1 to 1000 and steps at least 1")
    catalog = Catalog(spark, data_dir)
    passages = get_caption_passages(drop_failed(catalog["videos"]), catalog)
    scores = compute_tf_idf(passages.where(F.col("outcome").isin(*ENGLISH)))
    scores = scores.select(
        *VIDEO_KEY, "term", F.ceil(F.col("score") * 100).alias("score")
    )
    videos = scores.groupBy(*VIDEO_KEY).agg(
        F.sqrt(_sum_of_squares(F.col("score"))).alias("length"),
        F.bit_xor(F.xxhash64("term", "score")).alias("content_hash"),
    )
    videos = keep(videos)
    weight = F.zeroifnull(
        F.ceil(F.try_divide(FIXED_POINT_SCALE * F.col("score"), "length"))
    )
    weights = keep(
        lookup(scores, videos, VIDEO_KEY).select(
            *VIDEO_KEY, "term", weight.alias("weight")
        )
    )

    def reassign_topics(assignments: DataFrame) -> DataFrame:
        return _assign_nearest_topics(
            videos, weights, _compute_centroids(weights, assignments), n_topics
        )

    assignments = run_iterations(
        _select_seed_videos(videos, n_topics), [reassign_topics] * steps
    )

    sort_cols = [F.desc("total"), "term"]
    label_terms = top_n_per_group(
        _compute_centroids(weights, assignments), ["topic"], sort_cols, LABEL_TERMS
    )
    label = collect_in_order(F.col("term"), F.col("place"))
    labels = label_terms.groupBy("topic").agg(label.alias("topic_terms"))
    return assignments.join(F.broadcast(labels), "topic").select(
        *VIDEO_KEY, "topic", "topic_terms"
    )


def _sum_of_squares(score: Column) -> Column:
    """Sum squared scores exactly, using slower decimal arithmetic only where overflow is a risk."""
    is_small = score < 2**16
    integer_sum = F.sum(F.when(is_small, score * score))
    decimal_sum = F.sum(F.when(~is_small, score.cast("decimal(19,0)") * score))
    return F.zeroifnull(integer_sum) + F.zeroifnull(decimal_sum)


def _select_seed_videos(videos: DataFrame, n_topics: int) -> DataFrame:
    """Select one seed video per topic, deduplicated by content hash."""
    distinct_videos = videos.groupBy("content_hash").agg(
        F.min("video_id").alias("video_id")
    )
    seed_videos = distinct_videos.orderBy("content_hash").limit(n_topics)
    topic = F.row_number().over(Window.orderBy("content_hash")) - 1
    return seed_videos.select(*VIDEO_KEY, topic.alias("topic"))


def _compute_centroids(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the summed weight (`total`) and scaled mean weight (`pull`) per topic and term.

    Centroids are not normalized to unit length, so a video is assigned to the topic whose members
    are most similar to it on average. This stops a large, diffuse topic from absorbing the others.
    """
    totals = lookup(weights, assignments, VIDEO_KEY).groupBy("topic", "term")
    totals = totals.agg(F.sum("weight").alias("total"))
    totals_with_sizes = totals.join(
        F.broadcast(assignments.groupBy("topic").count()), "topic"
    )
    mean_weight = F.ceil(F.col("total") / F.col("count") * FIXED_POINT_SCALE)
    return totals_with_sizes.select("topic", "term", "total", mean_weight.alias("pull"))


def _assign_nearest_topics(
    videos: DataFrame, weights: DataFrame, centroids: DataFrame, n_topics: int
) -> DataFrame:
    """Assign each video to its most similar topic, or by content hash if it matches none.

    Centroid weights are pivoted to one row per term to avoid join fan-out.
    """
    pivot_aggs = {
        f"pull_{topic}": F.max(F.when(F.col("topic") == topic, F.col("pull")))
        for topic in range(n_topics)
    }
    pivoted = centroids.groupBy("term").agg(F.sum("total"), *pivot_aggs.values())
    pivoted = pivoted.toDF("term", "total", *pivot_aggs)
    joined = lookup_with_hot_key_broadcast(weights, pivoted, ["term"], "total")
    # Search in reverse order so that ties resolve to the highest topic number.
    similarities = F.array(
        *(F.sum(F.col("weight") * F.col(name)) for name in reversed(pivot_aggs))
    )
    best_topic = n_topics - F.array_position(similarities, F.array_max(similarities))
    nearest_topics = joined.groupBy(*VIDEO_KEY).agg(
        best_topic.cast("int").alias("nearest")
    )
    fallback_topic = F.pmod("content_hash", F.lit(n_topics)).cast("int")
    assignments = videos.join(nearest_topics, VIDEO_KEY, "left")
    return assignments.select(
        *VIDEO_KEY, F.coalesce("nearest", fallback_topic).alias("topic")
    )
