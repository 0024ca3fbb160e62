"""Select caption tracks and convert them to plain text.

A track can be as long as a live broadcast, so its text is processed as *passages*: chunks of
consecutive cues that can be cleaned independently with the same result as cleaning the whole track.
A track is collected into a single row only by jobs that output its full text. Jobs that need only
the leading words discard the rest during the scan.
"""

from collections.abc import Callable, Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.functions import subrip
from reelbook.functions.numbers import quotient
from reelbook.functions.text import (
    SUMMARY_WORDS,
    collapse_whitespace,
    collect_in_order,
    first_words,
    explode_non_empty,
    join_in_order,
    normalize_whitespace,
)
from reelbook.operators.joins import lookup, bloom_prefilter
from reelbook.operators.ranking import first_row_per_group
from reelbook.settings import PASSAGE_CUES
from reelbook.sources.schemas import TRACK_KEY, VIDEO_KEY
from reelbook.workspace import materialize_with_count

# Caption languages in order of preference: English, Vietnamese, then their auto-generated versions.
PREFERRED_LANGUAGES = ("en", "vi", "a.en", "a.vi")


def pick_caption(
    tracks: DataFrame, languages: Sequence[str] = PREFERRED_LANGUAGES
) -> DataFrame:
    """Select each video's track in the first available of `languages`, with a 1-based `preference`.

    Only language is considered: a failed or empty track outranks a valid one in a later language.
    """
    lang_code = F.col("lang_code")
    preference = F.array_position(F.lit(list(languages)), lang_code).cast("int")
    candidates = tracks.where(lang_code.isin(*languages)).withColumn(
        "preference", preference
    )
    return first_row_per_group(candidates, VIDEO_KEY, ["preference"])


def render_srt(cues: DataFrame) -> DataFrame:
    """Return each track's `n_cues` and full SubRip text `srt`, rendering the cues as stored.

    Chunks of cues are rendered and sorted in parallel before being concatenated.
    """
    blocks = cues.select(*TRACK_KEY, "cue_no", _block().alias("srt"))
    chunks = blocks.groupBy(*TRACK_KEY, _cue_chunk_no(cues).alias("stretch_no")).agg(
        F.size(collect_in_order(F.col("srt"), F.col("cue_no"))).alias("n_cues"),
        join_in_order(F.col("srt"), F.col("cue_no"), "\n\n").alias("srt"),
    )
    return chunks.groupBy(*TRACK_KEY).agg(
        F.sum("n_cues").alias("n_cues"),
        join_in_order(F.col("srt"), F.col("stretch_no"), "\n\n").alias("srt"),
    )


def get_srt_blocks(tracks: DataFrame, cues: DataFrame) -> DataFrame:
    """Return readable tracks as SubRip `text` blocks by `cue_no`, to be joined with blank lines.

    A track's `srt` is returned unchanged as a single block. If it is null, each cue becomes a block,
    including duplicates. Empty tracks produce no rows.
    """
    readable = tracks.where(F.isnull("fetch_error"))
    track_cues = lookup(
        cues, readable.where(F.isnull("srt")).select(*TRACK_KEY), TRACK_KEY, "left_semi"
    )
    srt_tracks = readable.where(F.col("srt") != "").select(*TRACK_KEY, F.lit(0), "srt")
    return track_cues.select(*TRACK_KEY, "cue_no", _block().alias("text")).union(
        srt_tracks
    )


def get_track_passages(tracks: DataFrame, cues: DataFrame) -> DataFrame:
    """Return the cleaned text of readable `tracks` as rows of `passage_no` and non-empty `text`.

    Uses a track's `srt`, falling back to its cues rendered as SubRip if that is null. Tracks that
    are empty after cleaning produce no rows.
    """
    readable = tracks.where(F.isnull("fetch_error"))
    srt_passages = readable.where(F.isnotnull("srt")).select(
        *TRACK_KEY, F.lit(0), "srt"
    )
    cue_passages = _build_cue_passages(
        cues, readable.where(F.isnull("srt")).select(*TRACK_KEY)
    )
    return _clean_segments(cue_passages.union(srt_passages))


def get_preferred_track_leads(
    tracks: DataFrame,
    cues: DataFrame,
    n_words: int,
    load_cues: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each video's preferred track with its `fetch_error` and first `n_words` cleaned words
    as `text` (null if there are none). Text is truncated before the shuffle.

    Cleaning cues individually differs from cleaning the whole track only after a cue with an
    unclosed `<`, so only tracks with a `<` in their leading words are re-read in full. Pass
    `load_cues` if those tracks' cues can be loaded more cheaply than by scanning all `cues`.
    """
    srt = F.col("srt")
    is_readable = F.isnull("fetch_error")
    truncated = tracks.select(
        *TRACK_KEY,
        "fetch_error",
        (is_readable & F.isnull(srt)).alias("is_in_cues"),
        F.when(is_readable, first_words(subrip.clean_subtitle(srt), n_words)).alias(
            "opening"
        ),
    )
    preferred = pick_caption(truncated).join(
        _get_leading_cue_words(cues, n_words), TRACK_KEY, "left"
    )
    text = F.nullif(F.expr("if(is_in_cues, text, opening)"), F.lit(""))
    is_ambiguous = F.expr("is_in_cues and contains(text, '<') is true").alias(
        "is_unsure"
    )
    leads = preferred.select(
        *TRACK_KEY, "fetch_error", text.alias("text"), is_ambiguous
    )
    leads, n_ambiguous = materialize_with_count(leads, F.col("is_unsure"))

    resolved = leads.where("not is_unsure").drop("is_unsure")
    ambiguous = leads.where("is_unsure").select(*TRACK_KEY)
    if not n_ambiguous:
        return resolved
    candidates = (
        load_cues(ambiguous)
        if load_cues
        else bloom_prefilter(cues, ambiguous, TRACK_KEY)
    )
    track_cues = lookup(candidates, ambiguous, TRACK_KEY, "left_semi")
    return resolved.unionByName(
        _get_leading_words_across_tags(track_cues, n_words), allowMissingColumns=True
    )


def concat_passages(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's passages, in order, into a single `text`."""
    text = join_in_order(F.col("text"), F.col("passage_no"), " ")
    return passages.groupBy(*keys).agg(text.alias("text"))


def select_leading_segments(
    segments: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n_words: int = SUMMARY_WORDS,
) -> DataFrame:
    """Select the segments that can contribute to their group's first `n_words`.

    `text` must be whitespace-normalized and non-empty, so n words need at most the first n words of
    n segments. Each input partition shuffles no more than that per group. Duplicate rows count once
    but are retained.
    """
    truncated = segments.select(
        *keys, order_col, first_words(F.col("text"), n_words).alias("text")
    )
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        truncated.withColumn("place", rank)
        .where(F.col("place") <= n_words)
        .drop("place")
    )


def get_leading_words(
    segments: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n_words: int = SUMMARY_WORDS,
) -> DataFrame:
    """Return each group's first `n_words` as `text`, given normalized, non-empty `text` segments."""
    text = first_words(join_in_order(F.col("text"), F.col(order_col), " "), n_words)
    return (
        select_leading_segments(segments, keys, order_col, n_words)
        .groupBy(*keys)
        .agg(text.alias("text"))
    )


def _get_leading_cue_words(cues: DataFrame, n_words: int) -> DataFrame:
    """Apply `get_leading_words` to each track, cleaning every cue independently."""
    cleaned_cues = _clean_segments(
        cues.select(*TRACK_KEY, "cue_no", _render_minimal_block().alias("srt"))
    )
    return get_leading_words(cleaned_cues, TRACK_KEY, "cue_no", n_words)


def _get_leading_words_across_tags(cues: DataFrame, n_words: int) -> DataFrame:
    """Return each track's first `n_words` as `text` (or null), handling tags of any length.

    Each chunk is truncated to its leading words in four variants, depending on whether it starts
    and ends inside a tag. The angle brackets in the other chunks determine which variant applies.
    """
    srt, chunk_no = F.col("srt"), F.col("stretch_no")
    chunk_text = join_in_order(_render_minimal_block(), F.col("cue_no"), "\n")
    chunks = cues.groupBy(*TRACK_KEY, _cue_chunk_no(cues).alias("stretch_no")).agg(
        subrip.strip_timestamps(subrip.strip_cue_numbers(chunk_text)).alias("srt")
    )

    def build_variant(prefix: str, suffix: str) -> Column:
        stripped = subrip.strip_tags(F.concat(F.lit(prefix), srt, F.lit(suffix)))
        return first_words(collapse_whitespace(stripped), n_words + 2)

    closes_tag = srt.contains(">")
    opens_tag = F.substring_index(srt, ">", -1).contains("<")
    truncated = chunks.select(
        *TRACK_KEY,
        chunk_no,
        F.array(*starmap(build_variant, product(["", "<\n"], ["\n", "\n>"]))).alias(
            "versions"
        ),
        F.when(closes_tag, chunk_no).alias("closes_in"),
        F.when(opens_tag | closes_tag, opens_tag).alias("is_open"),
    )

    track_window = Window.partitionBy(*TRACK_KEY).orderBy(chunk_no)
    preceding_window = track_window.rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.last("is_open", ignorenulls=True)
    last_close = F.max("closes_in").over(Window.partitionBy(*TRACK_KEY))
    starts_in_tag = F.when(
        is_open.over(preceding_window) & (chunk_no <= last_close), 1
    ).otherwise(0)
    ends_in_tag = F.when(
        is_open.over(track_window) & (chunk_no < last_close), 1
    ).otherwise(0)
    segments = truncated.withColumn(
        "text", F.get("versions", 2 * starts_in_tag + ends_in_tag)
    )

    n_prior_words = F.zeroifnull(
        F.sum(F.regexp_count("text", F.lit("[^ ] "))).over(preceding_window)
    )
    leading_segments = segments.withColumn("n_ended", n_prior_words).where(
        F.col("n_ended") < n_words
    )
    text = first_words(
        normalize_whitespace(join_in_order(F.col("text"), chunk_no, "")), n_words
    )
    return leading_segments.groupBy(*TRACK_KEY).agg(
        F.when(text != "", text).alias("text")
    )


def _clean_segments(segments: DataFrame) -> DataFrame:
    text = explode_non_empty(subrip.clean_subtitle(F.col("srt")))
    return segments.withColumn("text", text).drop("srt")


def _cue_chunk_no(cues: DataFrame) -> Column:
    return quotient(F.col("cue_no"), PASSAGE_CUES.of(cues))


def _block() -> Column:
    return subrip.format_block(*map(F.col, ("cue_no", "start_ms", "end_ms", "text")))


def _render_minimal_block() -> Column:
    """Render a cue, omitting its number and timestamp lines if cleaning would fully remove them."""
    can_omit_header = subrip.is_header_strippable(
        F.col("cue_no"), F.col("start_ms"), F.col("end_ms")
    )
    return F.when(can_omit_header, F.col("text")).otherwise(_block())


def _build_cue_passages(cues: DataFrame, tracks: DataFrame) -> DataFrame:
    """Group the cues of `tracks` into `srt` passages so that no tag crosses a passage boundary."""
    srt = _render_minimal_block().alias("srt")
    blocks = cues.select(
        *TRACK_KEY, _cue_chunk_no(cues).alias("stretch_no"), "cue_no", srt
    )

    chunks = _find_bracket_positions(blocks).join(tracks, TRACK_KEY, "left_semi")
    marked_blocks = blocks.join(
        _mark_tag_continuations(chunks), [*TRACK_KEY, "stretch_no"]
    )
    passage_no = F.expr(
        "if(cue_no > settles_at, stretch_no, coalesce(begun_in, stretch_no))"
    )
    return marked_blocks.groupBy(*TRACK_KEY, passage_no.alias("passage_no")).agg(
        join_in_order(F.col("srt"), F.col("cue_no"), "\n").alias("srt")
    )


def _find_bracket_positions(blocks: DataFrame) -> DataFrame:
    """Find each chunk's last cue with an unclosed `<` (`opens_at`), last cue with a `>`
    (`closes_at`), and first cue with a `>` and no unclosed `<` (`settles_at`)."""
    cue_no, srt = F.col("cue_no"), F.col("srt")
    text = F.when(srt.contains(subrip.ARROW), subrip.strip_timestamps(srt)).otherwise(
        srt
    )
    opens_tag = F.substring_index(text, ">", -1).contains("<")
    closes_tag = text.contains(">")
    return blocks.groupBy(*TRACK_KEY, "stretch_no").agg(
        F.max(F.when(opens_tag, cue_no)).alias("opens_at"),
        F.max(F.when(closes_tag, cue_no)).alias("closes_at"),
        F.min(F.when(closes_tag & ~opens_tag, cue_no)).alias("settles_at"),
    )


def _mark_tag_continuations(chunks: DataFrame) -> DataFrame:
    """For chunks that start inside a tag, set `begun_in` to the passage where the tag opened.

    An unclosed `<` opens a tag that extends to the next `>`, possibly many cues later. The cues
    that finish the tag, up to `settles_at`, belong to the passage where it opened. Chunks entirely
    inside the tag are dropped, since cleaning would remove them anyway.
    """
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("stretch_no")
    preceding_window = track_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opened_at = F.max("opens_at").over(preceding_window)
    still_open = opened_at == F.greatest(
        opened_at, F.max("closes_at").over(preceding_window)
    )
    closes_later = opened_at < F.max("closes_at").over(full_window)
    marked = chunks.withColumn(
        "in_tag", F.coalesce(still_open & closes_later, F.lit(False))
    )

    own_passage_no = F.expr(
        "if(not in_tag or settles_at is not null, stretch_no, null)"
    )
    tag_passage_no = F.when(
        F.col("in_tag"), F.max(own_passage_no).over(preceding_window)
    )
    return marked.withColumn("begun_in", tag_passage_no).where(
        "not in_tag or closes_at is not null"
    )
