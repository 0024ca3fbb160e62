"""Build video transcripts from the preferred caption, falling back to speech recognition.

Each video gets an `outcome` that identifies the transcript source or the reason it is missing:

- a language code: the preferred caption produced text;
- `caption_failed`: the preferred caption could not be read, and no fallback is attempted;
- `speech`, `no_audio_stream`, `download_failed` or `model_failed`: the fallback was attempted.

Caption errors are reported in `message` and model errors in `model_error`. Videos awaiting the
speech fallback are marked `no_caption` or `empty_caption`. Caption and speech results are
materialized separately, so neither is recomputed after an executor is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.functions.text import SUMMARY_WORDS, lead_summary
from reelbook.operators.captions import (
    PREFERRED_LANGUAGES,
    pick_caption,
    get_preferred_track_leads,
    get_track_passages,
)
from reelbook.operators.metadata import drop_failed
from reelbook.operators.speech import pick_audio_stream, recognize_videos
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import VIDEO_KEY
from reelbook.workers.speech import SpeechLoader
from reelbook.workspace import keep

NO_CAPTION = "no_caption"
EMPTY_CAPTION = "empty_caption"
CAPTION_FAILED = "caption_failed"

SUMMARY_SCHEMA = (
    "video_id string, outcome string, message string, model_error string, n_bytes bigint,"
    " Summary string"
)


def get_caption_passages(videos: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the preferred captions as passages: `video_id`, `outcome`, `passage_no`, `text`."""
    passages = get_track_passages(
        _get_preferred_tracks(videos, catalog), _get_preferred_cues(catalog)
    )
    return passages.withColumnRenamed("lang_code", "outcome")


def caption_summaries(videos: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each video's `outcome`, `message` and `Summary` using only captions."""
    return _summarize_texts(
        _get_caption_leads(videos.select(*VIDEO_KEY), catalog, SUMMARY_WORDS)
    )


def needs_transcription(captions: DataFrame) -> DataFrame:
    """Filter to rows whose caption `outcome` requires the speech fallback."""
    return captions.where(_needs_speech_fallback())


def get_uncaptioned_videos(catalog: Catalog) -> DataFrame:
    """Return successfully fetched videos that need transcription, with metadata and `reason`."""
    videos = drop_failed(catalog["videos"])
    uncaptioned = needs_transcription(_get_caption_leads(videos, catalog, n_words=1))
    return uncaptioned.select(*videos.columns, F.col("outcome").alias("reason"))


def get_queued_streams(catalog: Catalog) -> DataFrame:
    """Inner-join `get_uncaptioned_videos` with each video's selected audio-only stream."""
    return get_uncaptioned_videos(catalog).join(
        pick_audio_stream(catalog["media_streams"]), VIDEO_KEY
    )


def speech_summaries(
    videos: DataFrame, catalog: Catalog, load_model: SpeechLoader
) -> DataFrame:
    """Return each video's `outcome`, `model_error` and `Summary` using only audio."""
    return _summarize_texts(recognize_videos(videos, catalog, load_model))


def with_speech_fallback(captions: DataFrame, speech: DataFrame) -> DataFrame:
    """Replace the rows of `captions` that need transcription with the `speech` results."""
    return captions.where(~_needs_speech_fallback()).unionByName(
        speech, allowMissingColumns=True
    )


def summarize_videos(
    videos: DataFrame, catalog: Catalog, load_model: SpeechLoader
) -> DataFrame:
    """Return each video's `outcome`, errors and `Summary` (null if there is no transcript).

    The model runs once per video that needs transcription. `videos` must have one row per video.
    """
    captions = keep(caption_summaries(videos, catalog))
    speech = keep(speech_summaries(needs_transcription(captions), catalog, load_model))
    return with_speech_fallback(captions, speech)


def get_transcript_passages(catalog: Catalog, load_model: SpeechLoader) -> DataFrame:
    """Return transcripts of all successfully fetched videos in the `get_caption_passages` schema.

    A speech transcript is a single uncleaned passage. A video without a transcript gets one row
    with null text.
    """
    videos = drop_failed(catalog["videos"])
    passages = keep(get_caption_passages(videos, catalog))
    uncaptioned = videos.join(
        passages.select(*VIDEO_KEY).distinct(), VIDEO_KEY, "left_anti"
    )
    outcomes = _with_caption_outcome(
        uncaptioned, pick_caption(catalog["caption_tracks"]), F.lit(False)
    )
    missing_text = keep(outcomes.select(*VIDEO_KEY, "outcome"))
    speech = keep(
        recognize_videos(needs_transcription(missing_text), catalog, load_model)
    )
    fallback = with_speech_fallback(
        missing_text, speech.select(*VIDEO_KEY, "outcome", "text")
    )
    return passages.unionByName(fallback.withColumn("passage_no", F.lit(0)))


def _get_preferred_tracks(videos: DataFrame, catalog: Catalog) -> DataFrame:
    return pick_caption(catalog["caption_tracks"].join(videos, VIDEO_KEY, "left_semi"))


def _get_preferred_cues(catalog: Catalog) -> DataFrame:
    return catalog["caption_cues"].where(F.col("lang_code").isin(*PREFERRED_LANGUAGES))


def _get_caption_leads(videos: DataFrame, catalog: Catalog, n_words: int) -> DataFrame:
    """Add the caption's `outcome`, `message` and first `n_words` words (`text`) to `videos`."""

    def get_track_cues(tracks: DataFrame) -> DataFrame:
        return _get_preferred_cues(catalog.narrowed_to(tracks))

    tracks = catalog["caption_tracks"]
    cues = _get_preferred_cues(catalog)
    leads = get_preferred_track_leads(tracks, cues, n_words, get_track_cues)
    return _with_caption_outcome(videos, leads, F.isnotnull("text"))


def _with_caption_outcome(
    videos: DataFrame, preferred_tracks: DataFrame, has_text: Column
) -> DataFrame:
    """Left-join `videos` with `preferred_tracks` and add `outcome` and `message`."""
    outcome = (
        F.when(F.isnull("lang_code"), NO_CAPTION)
        .when(F.isnotnull("message"), CAPTION_FAILED)
        .when(~has_text, EMPTY_CAPTION)
        .otherwise(F.col("lang_code"))
    )
    tracks = preferred_tracks.withColumnRenamed("fetch_error", "message")
    return videos.join(tracks, VIDEO_KEY, "left").withColumn("outcome", outcome)


def _needs_speech_fallback() -> Column:
    return F.col("outcome").isin(NO_CAPTION, EMPTY_CAPTION)


def _summarize_texts(texts: DataFrame) -> DataFrame:
    """Summarize `texts` and conform to `SUMMARY_SCHEMA`, filling missing columns with nulls."""
    summaries = texts.withColumn("Summary", lead_summary(F.col("text")))
    return summaries.to(StructType.fromDDL(SUMMARY_SCHEMA))
