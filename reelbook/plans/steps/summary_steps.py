"""Steps that transform a video's metadata, captions and streams into a report row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import display, subrip, text
from reelbook.operators import reports, speech, transcripts
from reelbook.operators.joins import semi_join
from reelbook.operators.metadata import filter_reportable
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import COLLECTION_KEY, TRACK_KEY, VIDEO_KEY
from reelbook.workers.speech import SpeechLoader, load_stand_in
from reelbook.workspace import keep


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and formatted duration of every video."""
    formatted = display.format_duration(F.col("length_s")).alias("Duration")
    return Catalog(spark, data_dir)["videos"].select(*VIDEO_KEY, "length_s", formatted)


def format_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and formatted view count of every video."""
    formatted = display.format_views(F.col("view_count")).alias("Views")
    return Catalog(spark, data_dir)["videos"].select(
        *VIDEO_KEY, "view_count", formatted
    )


def strip_cue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digit-only lines from every ingested SubRip text."""
    return _map_srt(spark, data_dir, subrip.strip_cue_numbers)


def strip_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove timestamp ranges from every ingested SubRip text."""
    return _map_srt(spark, data_dir, subrip.strip_timestamps)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove markup tags from every ingested SubRip text."""
    return _map_srt(spark, data_dir, subrip.strip_tags)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse every ingested SubRip text to one line with single spaces."""
    return _map_srt(spark, data_dir, text.normalize_whitespace)


def lead_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead summary of every ingested SubRip text, including non-preferred tracks."""
    return _map_srt(
        spark, data_dir, lambda srt: text.lead_summary(subrip.clean_subtitle(srt))
    )


def needs_transcription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable videos that have no caption text, with the reason."""
    return transcripts.get_uncaptioned_videos(Catalog(spark, data_dir)).select(
        *VIDEO_KEY, "reason"
    )


def pick_audio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first audio-only stream of every video."""
    return speech.pick_audio_stream(Catalog(spark, data_dir)["media_streams"])


def project_report(
    spark: SparkSession, data_dir: str, *, load_model: SpeechLoader = load_stand_in
) -> DataFrame:
    """Return the report rows of every stored collection, whether or not it was requested."""
    catalog = Catalog(spark, data_dir)
    entries = keep(catalog["collection_items"].distinct())
    enriched_entries = reports.describe_entries(entries, catalog, load_model)
    return reports.project_report(enriched_entries, "collection_key", "item_no")


def preview(
    spark: SparkSession, data_dir: str, *, load_model: SpeechLoader = load_stand_in
) -> DataFrame:
    """Return the first rows of `project_report` in order, as displayed by a report job.

    Rows are selected using metadata alone, so only the previewed videos are summarized.
    """
    catalog = Catalog(spark, data_dir)
    sort_cols = [*COLLECTION_KEY, "item_no"]
    reportable_entries = semi_join(
        catalog["collection_items"], filter_reportable(catalog["videos"]), VIDEO_KEY
    )
    entries = keep(reports.preview(reportable_entries.distinct(), sort_cols))
    enriched_entries = reports.describe_entries(entries, catalog, load_model)
    return reports.preview(
        reports.project_report(enriched_entries, "collection_key", "item_no"), sort_cols
    )


def _map_srt(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    tracks = Catalog(spark, data_dir)["caption_tracks"].where(F.isnotnull("srt"))
    return tracks.select(*TRACK_KEY, transform(F.col("srt")).alias("text"))
