"""Detect unavailable and duplicate playlist entries, and near-duplicate playlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.joins import lookup
from reelbook.operators.playlists import (
    PLAYLIST_KEY,
    deduplicate_entries,
    get_playlist_entries,
)
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.operators.similarity import SimilarSets
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workspace import keep, keeps_only_result

# Minimum shared video count and Jaccard similarity for two playlists to be near-duplicates.
MIN_SHARED = 3
MIN_JACCARD = 0.5


def playlist_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each playlist entry as `missing`, `unreadable`, `repeat` or `keep`.

    `new_index` renumbers each playlist's `keep` entries from 0.
    """
    catalog = Catalog(spark, data_dir)
    entries = get_playlist_entries(catalog)
    first_occurrences = deduplicate_entries(entries).withColumn("is_first", F.lit(True))
    flagged = entries.distinct().join(first_occurrences, entries.columns, "left")
    verdict = (
        F.when(F.isnull("watch_url"), "missing")
        .when(F.isnotnull("fetch_error"), "unreadable")
        .when(F.isnull("is_first"), "repeat")
        .otherwise("keep")
    )
    classified = lookup(flagged, catalog["videos"], VIDEO_KEY, "left")
    classified = keep(classified.select(*entries.columns, verdict.alias("verdict")))

    is_kept = F.col("verdict") == "keep"
    playlists = Sequences.by_position(classified, PLAYLIST_KEY, "item_no")
    numbered = playlists.scan(new_index=sum_before(is_kept.cast("long"))).rows
    return numbered.withColumn("new_index", F.when(is_kept, F.col("new_index")))


def playlist_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = MIN_JACCARD,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Find all pairs of near-duplicate playlists by the Jaccard similarity of their videos.

    The output is quadratic in the size of a duplicate group; `playlist_families` avoids this.
    """
    pairs = _similar_playlists(
        Catalog(spark, data_dir), min_jaccard, min_shared
    ).pairs()
    return pairs.withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))


@keeps_only_result
def playlist_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = MIN_JACCARD,
    min_shared: int = MIN_SHARED,
) -> DataFrame:
    """Group near-duplicate playlists into families (connected components).

    Each family is identified by its smallest playlist key and can be covered by a single report.
    A playlist with no near-duplicates forms its own family.
    """
    groups = _similar_playlists(
        Catalog(spark, data_dir), min_jaccard, min_shared
    ).groups()
    members = groups.toDF("collection_key", "family_key")
    sizes = members.groupBy("family_key").agg(F.count("*").alias("family_size"))
    return lookup(members, sizes, ["family_key"]).select(
        *members.columns, "family_size"
    )


def _similar_playlists(
    catalog: Catalog, min_jaccard: float, min_shared: int
) -> SimilarSets:
    members = get_playlist_entries(catalog).select("collection_key", "video_id")
    return SimilarSets(members.toDF("set_key", "element"), min_jaccard, min_shared)
