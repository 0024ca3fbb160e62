"""Jobs that select caption tracks and convert between cues, SubRip and plain text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions import subrip
from reelbook.operators import captions
from reelbook.operators.transcripts import CAPTION_FAILED
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import TRACK_KEY
from reelbook.sources.subtitle_files import read_manifest, write_subtitle_files
from reelbook.workspace import (
    frees_scratch,
    keep,
    resolve_new_output_path,
    resolve_output_path,
    write_table,
)


def pick_caption(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = captions.PREFERRED_LANGUAGES,
) -> DataFrame:
    """Select each video's caption track by `languages` priority, even if its fetch failed."""
    preferred_tracks = captions.pick_caption(
        Catalog(spark, data_dir)["caption_tracks"], languages
    )
    return preferred_tracks.select(*TRACK_KEY, "preference", "fetch_error")


def render_srt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each track's cues as one SubRip document, without renumbering or repairing them."""
    return captions.render_srt(Catalog(spark, data_dir)["caption_cues"])


@frees_scratch
def export_subtitle_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each successfully fetched, non-empty track as a SubRip file, regardless of size.

    Tracks ingested as text are written unchanged; the rest are rendered as in `render_srt`. Any
    previous export in `output` is overwritten. Returns the manifest, which is also stored there:
    each track's `status` (`written`, `empty` or `caption_failed`) and its file's `n_bytes` and
    `content_sha256`. The stored manifest additionally includes the path in `file`.
    """
    catalog = Catalog(spark, data_dir)
    output = resolve_output_path(spark, output, "subtitles")
    tracks = catalog["caption_tracks"]
    blocks = captions.get_srt_blocks(tracks, catalog["caption_cues"])
    fallback_status = F.when(F.isnull("fetch_error"), "empty").otherwise(CAPTION_FAILED)
    write_subtitle_files(tracks.withColumn("status", fallback_status), blocks, output)
    return read_manifest(spark, output).drop("file")


def parse_srt(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse tracks ingested as SubRip text into timed cues, one row per block.

    Valid blocks are written to `output` as a cue table, and invalid ones to `<output>_quarantine`.
    """
    output = resolve_new_output_path(spark, output, "imported_cues")
    tracks = Catalog(spark, data_dir)["caption_tracks"].where(F.isnull("fetch_error"))
    blocks = tracks.select(*TRACK_KEY, F.posexplode(subrip.split_blocks(F.col("srt"))))
    parsed = blocks.select(
        *TRACK_KEY,
        (F.col("pos") + 1).cast("long").alias("block_no"),
        subrip.parse_block(F.col("col")).alias("cue"),
    )
    parsed = keep(parsed.select(*TRACK_KEY, "block_no", "cue.*"))
    write_table(parsed.where("is_valid").drop("block_no", "is_valid"), output)
    invalid_blocks = parsed.where("not is_valid").select(*TRACK_KEY, "block_no", "text")
    write_table(invalid_blocks, f"{output}_quarantine")
    return parsed


def clean_subtitle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each successfully fetched track to one line of plain text, which may be empty."""
    catalog = Catalog(spark, data_dir)
    tracks = catalog["caption_tracks"].where(F.isnull("fetch_error"))
    texts = captions.concat_passages(
        captions.get_track_passages(tracks, catalog["caption_cues"]), TRACK_KEY
    )
    clean_text = F.coalesce("text", F.lit("")).alias("clean_text")
    return tracks.join(texts, TRACK_KEY, "left").select(*TRACK_KEY, clean_text)
