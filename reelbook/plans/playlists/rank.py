"""Rank videos by PageRank over playlist transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.graphs import page_rank
from reelbook.operators.playlists import PLAYLIST_KEY, get_playlist_entries
from reelbook.operators.sequences import Sequences, max_before
from reelbook.sources.catalog import Catalog
from reelbook.workspace import keep, keeps_only_result


@keeps_only_result
def video_rank(
    spark: SparkSession, data_dir: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score videos by PageRank over playlists to prioritize them for summarization.

    Each entry adds an edge from its video to the next entry's video. Self-loops are excluded.
    """
    entries = get_playlist_entries(Catalog(spark, data_dir))
    playlists = Sequences.by_position(entries.distinct(), PLAYLIST_KEY, "item_no")
    with_previous = playlists.scan(
        previous=max_before(F.struct("item_no", "video_id"))
    ).rows
    transitions = with_previous.select("previous.video_id", "video_id").toDF(
        "source", "target"
    )
    edges = transitions.where("source != target").groupBy("source", "target")
    edges = keep(edges.agg(F.count("*").alias("n_links")))
    nodes = entries.select(F.col("video_id").alias("node"))
    return page_rank(nodes, edges, steps, damping).withColumnRenamed("node", "video_id")
