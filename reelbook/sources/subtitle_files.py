"""Export caption tracks as SubRip files, with a Parquet manifest in the export directory.

Each track is written to `subtitles/<xx>/<hash>.<video_id>.<lang_code>.srt`. The hash shards files
across directories, avoids collisions between ids differing only in case, and prevents a leading `_`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.files import HadoopFileSystem
from reelbook.settings import SHUFFLE_PARTITIONS
from reelbook.sources.exports import list_existing_parts, safe_overwrite_writer
from reelbook.sources.schemas import TRACK_KEY
from reelbook.workers import file_parts
from reelbook.workspace import keep

MANIFEST_SCHEMA = (
    "video_id string, lang_code string, status string, n_bytes bigint, content_sha256 string,"
    " file string"
)

_SUBTITLES_DIR = "subtitles"
_BLOCK_SEPARATOR = b"\n\n"
_PART_SCHEMA = "part_no int, part string, n_bytes bigint, content_sha256 string"


def write_subtitle_files(
    tracks_df: DataFrame, blocks_df: DataFrame, folder: str
) -> None:
    """Overwrite the export in `folder` with a manifest of `tracks_df` and one file per track that
    has rows (`cue_no`, `text`) in `blocks_df`. Blocks are deduplicated, and the `status` of each
    exported track is set to `written`.

    A track is never collected into a single value. Tasks stream sorted ranges of blocks to part
    files next to `folder`, so long tracks are rendered in parallel and then concatenated. The
    previous export remains until all parts are written; the manifest appears after all files.
    """
    fs = HadoopFileSystem(tracks_df.sparkSession)
    n_partitions = SHUFFLE_PARTITIONS.of(tracks_df)
    list_existing_parts(fs, folder, "parquet", also=[_SUBTITLES_DIR])
    parent, name = fs.split(folder)
    with fs.new_temporary_folder(parent, "_subtitles-") as staging:
        path_args = fs.uri(parent), fs.split(staging)[1]
        sort_keys = [*TRACK_KEY, "cue_no"]
        deduped_df = blocks_df.repartitionByRange(
            n_partitions, *sort_keys
        ).dropDuplicates(sort_keys)
        sorted_df = deduped_df.sortWithinPartitions(*sort_keys).select(
            _file_name(), "text"
        )
        write = partial(file_parts.write_parts, *path_args, _BLOCK_SEPARATOR)
        parts_df = keep(sorted_df.mapInArrow(write, f"file string, {_PART_SCHEMA}"))

        sorted_parts = F.sort_array(
            F.collect_list(F.struct(*parts_df.drop("file").columns))
        )
        files_df = tracks_df.select(*TRACK_KEY, "status", _file_name()).join(
            parts_df.groupBy("file").agg(sorted_parts.alias("parts")), "file", "left"
        )
        files_df = files_df.withColumn(
            "status", F.expr("nvl2(parts, 'written', status)")
        )
        files_df = files_df.withColumn("file", F.expr("nvl2(parts, file, null)"))
        schema = StructType.fromDDL(MANIFEST_SCHEMA)
        publish = partial(
            file_parts.publish_files,
            *path_args,
            name,
            _BLOCK_SEPARATOR,
            to_arrow_schema(schema),
        )
        # Files must be published in the write's final stage, after it has cleared the directory.
        manifest_df = files_df.repartition(n_partitions, *TRACK_KEY).mapInArrow(
            publish, schema
        )
        safe_overwrite_writer(
            manifest_df, folder, "parquet", also=[_SUBTITLES_DIR]
        ).save(folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's manifest. Each `file` path is relative to `folder`."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/part-*.parquet")


def _file_name() -> Column:
    escaped = (
        F.replace(F.url_encode(name), F.lit("."), F.lit("%2E")) for name in TRACK_KEY
    )
    stem = F.concat_ws(".", *escaped)
    digest = F.md5(stem)
    pattern = f"{_SUBTITLES_DIR}/%s/%s.%s.srt"
    return F.format_string(
        pattern, digest.substr(1, 2), digest.substr(3, 6), stem
    ).alias("file")
