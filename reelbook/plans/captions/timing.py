"""Jobs that audit and align cue timings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.operators.intervals import find_longest_overlaps
from reelbook.operators.joins import semi_join, lookup
from reelbook.operators.sequences import Sequences, max_before
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import TRACK_KEY, VIDEO_KEY

SPAN_COLUMNS = ["start_ms", "end_ms"]


def caption_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each track's cues for numbering gaps, invalid timestamps and overlaps.

    Each cue is compared with the previous one by cue number. `covered_ms` is the total time during
    which at least one cue is on screen.
    """
    cues = Catalog(spark, data_dir)["caption_cues"].select(
        *TRACK_KEY, "cue_no", *SPAN_COLUMNS
    )
    ordered_cues = Sequences.by_position(cues.distinct(), TRACK_KEY, "cue_no")
    with_previous = ordered_cues.scan(
        previous=max_before(F.struct("cue_no", *SPAN_COLUMNS))
    ).rows
    start = F.col("start_ms")
    issue_counts = with_previous.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("n_cues"),
        F.count_if(F.col("end_ms") <= start).alias("n_bad_spans"),
        F.count_if(F.col("cue_no") > F.col("previous.cue_no") + 1).alias(
            "n_number_gaps"
        ),
        F.count_if(start < F.col("previous.start_ms")).alias("n_backward"),
        F.count_if(start < F.col("previous.end_ms")).alias("n_overlaps"),
    )
    return issue_counts.join(_compute_covered_time(cues), TRACK_KEY, "left").fillna(
        {"covered_ms": 0}
    )


def bilingual_subtitles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each English cue to the Vietnamese cue with the longest time overlap.

    Ties are broken by lowest cue number, and unmatched English cues are retained. Only videos with
    cues in both languages are included.
    """
    cues = Catalog(spark, data_dir)["caption_cues"]
    en_cues, vi_cues = (cues.where(F.col("lang_code") == code) for code in ("en", "vi"))

    # Cues with identical timestamps get the same match, so deduplicate spans before matching.
    best_overlaps = find_longest_overlaps(
        en_cues.select(*VIDEO_KEY, *SPAN_COLUMNS).distinct(),
        vi_cues.groupBy(*VIDEO_KEY, *SPAN_COLUMNS).agg(F.min("cue_no").alias("id")),
        VIDEO_KEY,
    ).withColumnRenamed("id", "vi_cue_no")
    vi_texts = vi_cues.select(*VIDEO_KEY, "cue_no", "text").toDF(
        *VIDEO_KEY, "vi_cue_no", "vi_text"
    )
    matches = lookup(best_overlaps, vi_texts.distinct(), [*VIDEO_KEY, "vi_cue_no"])

    en_texts = (
        semi_join(en_cues, vi_cues, VIDEO_KEY)
        .distinct()
        .withColumnRenamed("text", "en_text")
    )
    aligned = lookup(en_texts, matches, [*VIDEO_KEY, *SPAN_COLUMNS], "left")
    return aligned.select(
        *VIDEO_KEY,
        "cue_no",
        *SPAN_COLUMNS,
        "en_text",
        "vi_cue_no",
        "vi_text",
        "overlap_ms"
    )


def _compute_covered_time(cues: DataFrame) -> DataFrame:
    """Compute the length of the union of each track's cue intervals by sweeping in start order."""
    spans = cues.where("start_ms < end_ms").groupBy(*TRACK_KEY, "start_ms")
    spans = spans.agg(F.max("end_ms").alias("end_ms"))
    ordered_spans = Sequences.by_position(spans, TRACK_KEY, "start_ms", spacing=100)
    with_max_end = ordered_spans.scan(reached=max_before(F.col("end_ms"))).rows
    added_ms = F.greatest("end_ms", "reached") - F.greatest("start_ms", "reached")
    return with_max_end.groupBy(*TRACK_KEY).agg(F.sum(added_ms).alias("covered_ms"))
