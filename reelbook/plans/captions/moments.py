"""Chapter summary and phrase search jobs. Cues are cleaned individually to preserve timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.numbers import floor_div
from reelbook.functions.subrip import clean_subtitle, strip_markup
from reelbook.functions.text import (
    first_words,
    explode_non_empty,
    lead_summary,
    terms,
    word_count,
)
from reelbook.operators.captions import get_leading_words, pick_caption
from reelbook.operators.joins import lookup, bloom_prefilter
from reelbook.operators.sequences import Sequences, sum_before
from reelbook.operators.terms import tokenize_query
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import TRACK_KEY
from reelbook.workspace import keep

EXAMPLE_PHRASE = "belora tamiku soverin"


def chapter_summaries(
    spark: SparkSession, data_dir: str, *, chapter_ms: int = 300_000
) -> DataFrame:
    """Summarize each preferred caption in windows of `chapter_ms` (five minutes by default)."""
    catalog = Catalog(spark, data_dir)
    tracks = pick_caption(catalog["caption_tracks"]).where(F.isnull("fetch_error"))
    cues = lookup(
        catalog["caption_cues"], keep(tracks.select(*TRACK_KEY)), TRACK_KEY, "left_semi"
    )
    cleaned_cues = cues.withColumn(
        "text", explode_non_empty(clean_subtitle(F.col("text")))
    )
    chapter_cues = cleaned_cues.select(
        *TRACK_KEY,
        floor_div(F.col("start_ms"), chapter_ms).alias("chapter_no"),
        "cue_no",
        "start_ms",
        word_count(F.col("text")).alias("n_words"),
        first_words(F.col("text")).alias("text"),
    )
    chapter_cues = keep(chapter_cues.distinct())

    chapter_key = ["video_id", "chapter_no", "lang_code"]
    chapter_stats = chapter_cues.groupBy(*chapter_key).agg(
        F.min("start_ms").alias("start_ms"), F.sum("n_words").alias("n_words")
    )
    chapters = chapter_stats.join(
        get_leading_words(chapter_cues, chapter_key, "cue_no"), chapter_key
    )
    return chapters.select(
        *chapter_stats.columns, lead_summary(F.col("text")).alias("Summary")
    )


def caption_phrase_search(
    spark: SparkSession, data_dir: str, *, phrase: str = EXAMPLE_PHRASE
) -> DataFrame:
    """Find all occurrences of `phrase` as consecutive terms, including across cue boundaries.

    `term_no` is the 1-based term position within the track. `cue_no` and `start_ms` come from the
    cue where the match starts, and `end_ms` from the cue where it ends.
    """
    query_terms = tokenize_query(spark, phrase)
    cues = Catalog(spark, data_dir)["caption_cues"]
    tokenized = cues.withColumn("terms", terms(strip_markup(F.col("text"))))
    cue_terms = tokenized.select(
        *TRACK_KEY,
        "cue_no",
        "start_ms",
        "end_ms",
        F.zeroifnull(F.array_size("terms")).alias("n_terms"),
        F.when(F.arrays_overlap("terms", F.lit(query_terms)), F.col("terms")).alias(
            "terms"
        ),
    )
    cue_terms = keep(cue_terms)

    # Only tracks containing the longest query term (likely the most selective) need term offsets.
    anchor_cues = cue_terms.where(F.array_contains("terms", max(query_terms, key=len)))
    candidate_cues = bloom_prefilter(cue_terms, anchor_cues, TRACK_KEY).distinct()
    ordered_cues = Sequences.by_position(candidate_cues, TRACK_KEY, "cue_no")
    with_offsets = ordered_cues.scan(offset=sum_before(F.col("n_terms"))).rows

    # An occurrence of query term k implies a candidate match starting k terms earlier.
    term_matches = (
        with_offsets.select("*", F.posexplode("terms").alias("place", "term"))
        .select("*", F.posexplode(F.lit(query_terms)).alias("k", "wanted"))
        .where("term = wanted")
    )
    term_no = F.col("offset") + F.col("place") - F.col("k") + 1
    candidate_matches = term_matches.groupBy(*TRACK_KEY, term_no.alias("term_no")).agg(
        F.min("cue_no").alias("cue_no"),
        F.min_by("start_ms", "k").alias("start_ms"),
        F.max_by("end_ms", "k").alias("end_ms"),
        F.count("*").alias("n_votes"),
    )
    return candidate_matches.where(F.col("n_votes") == len(query_terms)).drop("n_votes")
