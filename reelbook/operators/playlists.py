"""Read and deduplicate the ordered video entries of playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.urls import PLAYLIST
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY

PLAYLIST_KEY = ["collection_key"]


def get_playlist_entries(catalog: Catalog) -> DataFrame:
    """Return `collection_key`, `item_no` and `video_id` for all playlists, including duplicates."""
    items = catalog["collection_items"]
    return items.where(F.col("source_type") == PLAYLIST).drop("source_type")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one row per playlist and video, keeping the lowest `item_no`."""
    return entries.groupBy(*PLAYLIST_KEY, *VIDEO_KEY).agg(
        F.min("item_no").alias("item_no")
    )
