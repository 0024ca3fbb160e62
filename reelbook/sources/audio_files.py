"""Read downloaded audio from files named `stream<stream_no>.<video_id>.<extension>`.

The stream prefix comes first because a video ID may start with `_`, and Spark skips such files.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.files import HadoopFileSystem
from reelbook.operators.ranking import last_row_per_group
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.sources.file_listing import list_files
from reelbook.sources.schemas import STREAM_KEY, TABLES
from reelbook.workers.stored_files import read_files

_FILE_NAME_PATTERN = r"\Astream(-?\d+)\.(.*)\.[^.]+\z"


def audio_file_name(video_id: Column, stream_no: Column, extension: str) -> Column:
    """Build the file name for a stream, percent-encoding unsafe characters."""
    prefix = F.concat(F.lit("stream"), stream_no.cast("string"))
    return F.concat_ws(".", prefix, F.url_encode(video_id), F.lit(extension))


def read_audio_files(
    spark: SparkSession, folder: str, streams: DataFrame | None = None
) -> DataFrame:
    """Recursively read `folder` as an `audio` table, optionally filtered to `streams`.

    Empty files are skipped. If a stream has several files, the largest is used. Files are listed
    on executors, selected by name and size, and only then opened by the task that emits their
    rows. No per-file metadata is collected to the driver.
    """
    return open_audio_files(folder, choose_audio_files(spark, folder, streams))


def choose_audio_files(
    spark: SparkSession, folder: str, streams: DataFrame | None = None
) -> DataFrame:
    """Select the largest non-empty `file` per stream, with its `length` and `modified_ns`."""
    listing = list_files(spark, folder, dated=True)
    name = F.substring_index("file", "/", -1)
    files = listing.where(
        name.rlike(_FILE_NAME_PATTERN) & (F.col("length") > 0)
    ).select(
        F.try_url_decode(F.regexp_extract(name, _FILE_NAME_PATTERN, 2)).alias(
            "video_id"
        ),
        F.regexp_extract(name, _FILE_NAME_PATTERN, 1)
        .try_cast("long")
        .alias("stream_no"),
        "length",
        "modified_ns",
        "file",
    )
    if streams is not None:
        files = files.join(streams, STREAM_KEY, "left_semi")
    return last_row_per_group(
        files.dropna(subset=STREAM_KEY), STREAM_KEY, ["length", "file"]
    )


def open_audio_files(folder: str, files: DataFrame) -> DataFrame:
    """Load the given `files` from `folder` as an `audio` table."""
    # The rows don't contain the file contents yet, so Spark would otherwise use a single task.
    partitioned = files.select(*STREAM_KEY, "file").repartition(
        SHUFFLE_PARTITIONS.of(files), "file"
    )
    read_batches = partial(read_files, HadoopFileSystem(files.sparkSession).uri(folder))
    return partitioned.mapInArrow(read_batches, TABLES["audio"])
