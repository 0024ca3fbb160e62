"""Data quality checks and profiling for the landed tables, performed before a run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.functions.urls import CHANNEL
from reelbook.operators.captions import pick_caption
from reelbook.operators.graphs import resolve_chains
from reelbook.operators.joins import lookup
from reelbook.operators.metadata import drop_failed
from reelbook.sources.catalog import Catalog
from reelbook.sources.schemas import STREAM_KEY, TRACK_KEY, VIDEO_KEY
from reelbook.workspace import keeps_only_result, resolve_new_output_path, write_table

REPORT_INPUTS = (
    "collection_items",
    "videos",
    "caption_tracks",
    "caption_cues",
    "media_streams",
    "audio",
)

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def validate_catalog(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find videos with referential integrity violations or invalid values.

    Returns one row per violated `rule` and video, with the number of offending rows. Valid tables
    produce no rows. A missing column or type mismatch fails the job before any data is read.
    """
    output = resolve_new_output_path(spark, output, "findings")
    catalog = Catalog(spark, data_dir)
    catalog.check_schemas(REPORT_INPUTS)
    items, videos, tracks, cues, streams, audio = (
        catalog[name] for name in REPORT_INPUTS
    )

    entry_counts = items.distinct().groupBy(*VIDEO_KEY).count()
    cue_counts = (
        cues.select(*TRACK_KEY, "cue_no").distinct().groupBy(*TRACK_KEY).count()
    )
    tracks_without_srt = tracks.where("fetch_error is null and srt is null")
    violations = {
        "entry_without_video": entry_counts.join(videos, VIDEO_KEY, "left_anti"),
        "track_without_video": tracks.groupBy(*VIDEO_KEY)
        .count()
        .join(videos, VIDEO_KEY, "left_anti"),
        "cue_without_track": cue_counts.join(tracks, TRACK_KEY, "left_anti"),
        "track_without_text": _with_unit_count(
            tracks_without_srt.join(cue_counts, TRACK_KEY, "left_anti")
        ),
        "audio_without_stream": _with_unit_count(
            audio.join(streams.where("audio_only"), STREAM_KEY, "left_anti")
        ),
        "video_without_streams": _with_unit_count(
            drop_failed(videos).join(
                streams.select(*VIDEO_KEY).distinct(), VIDEO_KEY, "left_anti"
            )
        ),
        "negative_number": _with_unit_count(
            videos.where("length_s < 0 or view_count < 0")
        ),
    }
    labelled = (
        df.select(F.lit(rule).alias("rule"), *VIDEO_KEY, "count")
        for rule, df in violations.items()
    )
    findings = reduce(DataFrame.union, labelled).groupBy("rule", *VIDEO_KEY)
    findings = findings.agg(F.sum("count").alias("n_rows"))
    return write_table(findings, output)


@keeps_only_result
def resolve_channel_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each channel alias to the current channel key by following its redirects.

    The status is `resolved`, `dead_end` if the final key has no entries, or `loop` if the redirect
    chain contains a cycle.
    """
    catalog = Catalog(spark, data_dir)
    chains = resolve_chains(catalog["channel_aliases"].toDF("source", "target"))
    chains = chains.toDF("alias_key", "final_key", "hops")
    channels = catalog["collection_items"].where(F.col("source_type") == CHANNEL)
    channel_keys = channels.select(
        F.col("collection_key").alias("final_key"), "source_type"
    ).distinct()
    status = F.when(F.isnull("source_type"), "dead_end").otherwise("resolved")
    status = F.when(F.isnull("final_key"), "loop").otherwise(status)
    joined = lookup(chains, channel_keys, ["final_key"], "left")
    return joined.select(*chains.columns, status.alias("status"))


def approx_length_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length and view count percentiles per preferred caption language and overall (`all`).

    The `none` group profiles the videos that fall back to speech recognition. Null and negative
    values are excluded, and every estimate is a value present in the data.
    """
    catalog = Catalog(spark, data_dir)
    preferred_tracks = pick_caption(catalog["caption_tracks"]).select(*TRACK_KEY)
    groups = F.array(F.coalesce("lang_code", F.lit("none")), F.lit("all"))
    values = (
        drop_failed(catalog["videos"])
        .join(preferred_tracks, VIDEO_KEY, "left")
        .withColumn("caption_group", F.explode(groups))
        .unpivot("caption_group", ["length_s", "view_count"], "measure", "value")
        .where("value >= 0")
    )
    group_cols = ["caption_group", "measure"]
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = values.groupBy(*group_cols).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates"))
    estimates = quantiles.select(
        *group_cols, "n_values", by_percent.alias("percent", "estimate")
    )

    # percentile_approx uses doubles, which lose precision above 2**53, so recover the original value.
    large_values = values.where(F.col("value") > 2**53)
    originals = large_values.groupBy(
        *group_cols, F.col("value").cast("double").alias("sketched")
    ).max("value")
    joined = estimates.withColumn("sketched", F.col("estimate").cast("double")).join(
        originals.toDF(*group_cols, "sketched", "origin"),
        [*group_cols, "sketched"],
        "left",
    )
    estimate = F.coalesce("origin", "estimate").alias("estimate")
    return joined.select(*group_cols, "percent", "n_values", estimate)


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("count", F.lit(1))
