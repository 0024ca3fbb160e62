"""Recommend videos for playlists using MinHash clustering (Das et al., 2007).

In each of several clusterings, playlists whose video sets have the same MinHash form a cluster.
Two playlists therefore collide with probability equal to their Jaccard similarity, regardless of
video order, and no pairwise comparison of playlists or videos is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.playlists import (
    PLAYLIST_KEY,
    deduplicate_entries,
    get_playlist_entries,
)
from reelbook.operators.ranking import top_n_per_group
from reelbook.operators.sequences import Sequences, count_before, min_after
from reelbook.settings import BLOCK_ROWS, SHUFFLE_PARTITIONS
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workspace import keep, materialize_with_metric, keeps_only_result

# Minimum playlist size required to hold out one video for evaluation.
MIN_VIDEOS = 5

# The cluster containing all playlists, which provides popularity-based recommendations.
_GLOBAL_CLUSTER_ID = 0

# Target number of small-cluster video rows per task, sized to aggregate in memory.
_ROWS_PER_TASK = 1_000_000


@keeps_only_result
def playlist_recommendations(
    spark: SparkSession, data_dir: str, *, top: int = 10, clusterings: int = 12
) -> DataFrame:
    """Recommend `top` new videos, ranked best first, for each playlist with at least five videos.

    The last video of each such playlist is held out from training and returned as
    `hidden_video_id`. The hit rate on these videos measures recommendation quality.
    """
    entries = deduplicate_entries(get_playlist_entries(Catalog(spark, data_dir)))
    indexed = Sequences.by_position(entries, PLAYLIST_KEY, "item_no").scan(
        index=count_before(), next_item_no=min_after(F.col("item_no"))
    )
    is_holdout = F.isnull("next_item_no") & (F.col("index") >= MIN_VIDEOS - 1)
    indexed = keep(
        indexed.rows.select(
            *PLAYLIST_KEY, "index", *VIDEO_KEY, is_holdout.alias("is_hidden")
        )
    )

    training = indexed.where("not is_hidden").drop("is_hidden")
    holdout = indexed.where("is_hidden").select(*PLAYLIST_KEY, *VIDEO_KEY)
    holdout = holdout.withColumnRenamed("video_id", "hidden_video_id")
    targets = lookup(training, holdout, PLAYLIST_KEY, "left_semi")
    return recommend_videos(training, targets, top, clusterings).join(
        holdout, PLAYLIST_KEY
    )


def recommend_videos(
    training: DataFrame, targets: DataFrame, top: int, clusterings: int
) -> DataFrame:
    """Return the `top` new videos from `training` for each playlist in `targets`, ranked by `place`.

    Both inputs have `collection_key`, a contiguous zero-based `index`, and `video_id`. A video's
    score is its maximum `chance` across the playlist's clusters. The global cluster contains all
    playlists, so a playlist gets fewer recommendations only if no more videos exist.

    A playlist with n videos lacks at least `top` of a cluster's n + top highest-scoring videos, so
    lower-ranked candidates can safely be pruned.
    """
    n_rows = F.zeroifnull(F.sum(F.col("n_videos") * F.size("small")))
    playlists, n_small_rows = materialize_with_metric(
        _assign_clusters(training, clusterings), n_rows
    )
    n_partitions = max(SHUFFLE_PARTITIONS.of(training), n_small_rows // _ROWS_PER_TASK)
    small, large = (
        playlists.where(F.size(name) > 0).select(
            *PLAYLIST_KEY, F.col(name).alias("clusters")
        )
        for name in ("small", "large")
    )
    candidates = _get_small_cluster_candidates(
        training, targets, small, top, n_partitions
    )
    candidates = candidates.unionByName(
        _get_large_cluster_candidates(training, targets, large, top)
    )
    top_candidates = _select_top_candidates(
        _max_score_per_candidate(candidates.repartition(*PLAYLIST_KEY)), top
    )
    return top_candidates.select(*PLAYLIST_KEY, "place", *VIDEO_KEY)


def _assign_clusters(training: DataFrame, clusterings: int) -> DataFrame:
    """Return each playlist's `n_videos` and its `small` and `large` clusters. A cluster is small if
    its members' videos fit in one block. Singleton MinHash clusters yield no candidates and are dropped.
    """
    min_hashes = (
        F.min(F.xxhash64(F.lit(seed), *VIDEO_KEY)) for seed in range(clusterings)
    )
    clusters = F.array(F.lit(_GLOBAL_CLUSTER_ID), *min_hashes).alias("clusters")
    playlists = training.groupBy(*PLAYLIST_KEY).agg(
        F.count("*").alias("n_videos"), clusters
    )
    members = keep(
        playlists.withColumn("cluster", F.explode("clusters")).drop("clusters")
    )

    is_small = (F.sum("n_videos") <= BLOCK_ROWS.of(training)).alias("is_small")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"), is_small)
    eligible_clusters = sizes.where(
        (F.col("size") > 1) | (F.col("cluster") == _GLOBAL_CLUSTER_ID)
    )
    by_playlist = lookup(members, eligible_clusters, ["cluster"]).groupBy(
        *PLAYLIST_KEY, "n_videos"
    )
    return by_playlist.agg(
        F.expr("collect_list(if(is_small, cluster, null)) as small"),
        F.expr("collect_list(if(is_small, null, cluster)) as large"),
    )


def _get_small_cluster_candidates(
    training: DataFrame,
    targets: DataFrame,
    playlists: DataFrame,
    top: int,
    n_partitions: int,
) -> DataFrame:
    """Return the `top` new videos and their `chance` from each of a target playlist's `clusters`.

    Each playlist is shuffled as one row per cluster, so a cluster's counting, ranking and
    candidate selection all happen within a single task.
    """

    def explode_clusters(df: DataFrame) -> DataFrame:
        video_lists = lookup(df, playlists, PLAYLIST_KEY, "left_semi").groupBy(
            *PLAYLIST_KEY
        )
        video_lists = video_lists.agg(F.collect_list("video_id").alias("held")).join(
            playlists, PLAYLIST_KEY
        )
        members = video_lists.select(
            *PLAYLIST_KEY, "held", F.explode("clusters").alias("cluster")
        )
        return members.repartition(n_partitions, "cluster")

    members = explode_clusters(training).select(
        "cluster", F.posexplode("held").alias("index", *VIDEO_KEY)
    )
    sort_key = F.struct((-F.col("n_holders")).alias("order"), *VIDEO_KEY)
    ranking = F.sort_array(F.collect_list(sort_key)).alias("ranking")
    clusters = (
        _count_playlists_per_video(members)
        .groupBy("cluster")
        .agg(*_size_and_cohesion(), ranking)
    )

    joined = explode_clusters(targets).join(clusters.hint("merge"), "cluster")
    joined = joined.withColumn(
        "ranking", F.slice("ranking", 1, F.size("held") + max(top, 0))
    )
    new_videos = F.slice(F.array_except("ranking.video_id", "held"), 1, max(top, 0))
    position = F.array_position("ranking.video_id", F.col("video_id")).cast("int")
    probability = _inclusion_probability(
        -F.element_at("ranking", position)["order"]
    ).alias("chance")
    return joined.withColumn("video_id", F.explode(new_videos)).select(
        *PLAYLIST_KEY, *VIDEO_KEY, probability
    )


def _get_large_cluster_candidates(
    training: DataFrame, targets: DataFrame, playlists: DataFrame, top: int
) -> DataFrame:
    """Return the `top` new videos and their `chance` across all of a target playlist's `clusters`.
    No task has to hold an entire playlist or cluster in memory."""

    def explode_clusters(df: DataFrame) -> DataFrame:
        return lookup(df, playlists, PLAYLIST_KEY).withColumn(
            "cluster", F.explode("clusters")
        )

    index = F.col("index")
    ranks = F.sequence(F.when(index == 0, 0).otherwise(index + top), index + top)
    candidate_ranks = explode_clusters(targets).select(
        *PLAYLIST_KEY, "cluster", F.explode(ranks).alias("rank")
    )
    candidates = lookup(
        candidate_ranks, _rank_videos(explode_clusters(training)), ["cluster", "rank"]
    )
    new_videos = _max_score_per_candidate(candidates).join(
        targets, [*PLAYLIST_KEY, *VIDEO_KEY], "left_anti"
    )
    return _select_top_candidates(new_videos, top).drop("place")


def _rank_videos(members: DataFrame) -> DataFrame:
    """Return the videos in each `cluster` with their zero-based `rank` and their `chance`."""
    counts = keep(_count_playlists_per_video(members))
    cluster_stats = counts.groupBy("cluster").agg(*_size_and_cohesion())
    sort_key = (-_inclusion_probability(F.col("n_holders"))).alias("order")
    scored = lookup(counts, cluster_stats, ["cluster"]).select(
        "cluster", *VIDEO_KEY, sort_key
    )
    ranked = Sequences.by_range(scored, ["cluster"], ["order", *VIDEO_KEY]).scan(
        rank=count_before()
    )
    return ranked.rows.select(
        "cluster", "rank", *VIDEO_KEY, (-F.col("order")).alias("chance")
    )


def _count_playlists_per_video(members: DataFrame) -> DataFrame:
    return members.groupBy("cluster", *VIDEO_KEY).agg(
        F.count("*").alias("n_holders"),
        F.count_if(F.col("index") == 0).alias("n_opened"),
    )


def _size_and_cohesion() -> list[Column]:
    """Return per-cluster aggregates over `_count_playlists_per_video`: `size`, the number of
    playlists, and `cohesion`, the probability that a video in one playlist is also in another.
    """
    n_playlists = F.col("n_holders")
    size = F.sum("n_opened")
    n_matching_pairs = F.sum(n_playlists.cast("decimal(19,0)") * (n_playlists - 1))
    cohesion = F.zeroifnull(
        F.try_divide(n_matching_pairs.cast("double") / F.sum(n_playlists), size - 1)
    )
    return [size.alias("size"), cohesion.alias("cohesion")]


def _inclusion_probability(n_playlists: Column) -> Column:
    """Estimate the probability that a new playlist in a cluster contains a video. This is the
    fraction of playlists containing it, with the first occurrence weighted by the cluster's cohesion.
    """
    return (n_playlists - 1 + F.col("cohesion")) / F.col("size")


def _max_score_per_candidate(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*PLAYLIST_KEY, *VIDEO_KEY).agg(
        F.max("chance").alias("chance")
    )


def _select_top_candidates(scored: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(scored, PLAYLIST_KEY, [F.desc("chance"), *VIDEO_KEY], top)
