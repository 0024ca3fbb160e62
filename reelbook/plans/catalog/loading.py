"""Jobs that load raw files and records into typed tables."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.files import HadoopFileSystem
from reelbook.operators.speech import pick_audio_stream
from reelbook.sources.audio_files import (
    choose_audio_files,
    open_audio_files,
    read_audio_files,
)
from reelbook.sources.bucketed_tables import BucketedTable
from reelbook.sources.catalog import Catalog
from reelbook.sources.records import OK, read_records
from reelbook.sources.request_files import DAY_PARTITION_PREFIX, read_request_files
from reelbook.sources.schemas import STREAM_KEY, TABLES, VIDEO_FIELDS, VIDEO_KEY_FIELDS
from reelbook.sources.stored_tables import KeyedTable
from reelbook.workers.speech import DOWNLOAD_FAILED
from reelbook.workspace import (
    keep,
    materialize_with_metric,
    keeps_only_result,
    resolve_new_output_path,
    resolve_output_path,
    scratch_scope,
    write_table,
)

_LANDED_FILES_SCHEMA = (
    "video_id string, stream_no bigint, length bigint, modified_ns bigint"
)


def get_request_tables(spark: SparkSession, path: str) -> tuple[KeyedTable, KeyedTable]:
    """Return the request and quarantine tables maintained by `read_url_files`."""
    request_schema = f"{TABLES['url_requests']}, landed_day date"
    quarantine_schema = "landed_day date, file string, rejected string"
    return (
        KeyedTable(spark, path, request_schema, ["landed_day"]),
        KeyedTable(spark, f"{path}_quarantine", quarantine_schema, ["landed_day"]),
    )


def read_url_files(
    spark: SparkSession,
    folder: str,
    *,
    days: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load daily partitions of CSV requests into a stored request table, one row per request.

    `days` lists the dates to load as `YYYY-MM-DD` and defaults to all in `folder`. Reloading a day
    overwrites only that day's rows. Records that do not match the schema are written to
    `<output>_quarantine`. URL contents are not validated.
    """
    if not days:
        names = HadoopFileSystem(spark).names(folder)
        days = [
            name.removeprefix(DAY_PARTITION_PREFIX)
            for name in names
            if name.startswith(DAY_PARTITION_PREFIX)
        ]
    dates = [date.fromisoformat(day) for day in days]
    loaded_days = spark.createDataFrame(
        pa.table({"landed_day": pa.array(dates, pa.date32())})
    )
    records = keep(
        read_request_files(spark, folder).where(F.col("landed_day").isin(dates))
    )

    requests, quarantine = get_request_tables(
        spark, resolve_output_path(spark, output, "url_requests")
    )
    valid_records = (
        records.where(F.isnull("rejected")).select(*requests.columns).distinct()
    )
    quarantine.upsert(
        quarantine.next_commit(), records.where(F.isnotnull("rejected")), loaded_days
    )
    requests.upsert(requests.next_commit(), valid_records, loaded_days)
    return requests.read()


def read_video_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw JSON video records into a typed table and assign each a validation status.

    Records with status `ok` are written to `output`, and the rest to `<output>_quarantine` with
    their payload. Malformed payloads never fail the job.
    """
    output = resolve_new_output_path(spark, output, "video_records")
    raw = Catalog(spark, data_dir)["video_records"]
    is_ok = F.col("status") == OK
    parsed = read_records(raw, VIDEO_FIELDS, VIDEO_KEY_FIELDS)
    parsed = keep(parsed.withColumn("payload", F.when(~is_ok, F.col("payload"))))
    write_table(parsed.where(is_ok).select("record_id", *VIDEO_FIELDS), output)
    write_table(
        parsed.where(~is_ok).select(*raw.columns, "status"), f"{output}_quarantine"
    )
    return parsed.drop("payload")


def load_audio(spark: SparkSession, data_dir: str, *, audio_dir: str) -> DataFrame:
    """Find the downloaded file for each video's first audio-only stream in `audio_dir`.

    Files found are reported as `loaded` with their size and SHA-256. A missing file is a failed
    download, with no fallback to another stream. If a stream has several files, the largest is
    used. Only selected files are opened, and they are hashed in the reading task to avoid
    shuffling their contents.
    """
    streams = pick_audio_stream(Catalog(spark, data_dir)["media_streams"]).select(
        *STREAM_KEY
    )
    files = read_audio_files(spark, audio_dir, streams).select(
        *STREAM_KEY,
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
    )
    status = F.when(F.isnull("n_bytes"), DOWNLOAD_FAILED).otherwise("loaded")
    stream_files = streams.join(files, STREAM_KEY, "left")
    return stream_files.select(
        *STREAM_KEY, status.alias("status"), "n_bytes", "content_sha256"
    )


@keeps_only_result
def land_audio_files(
    spark: SparkSession,
    folder: str,
    *,
    n_buckets: int | None = None,
    portions: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Incrementally ingest downloads from `folder` into the bucketed audio table at `output`.

    Other jobs read this table at `<data_dir>/audio.parquet`. A file is opened only if its stream is
    new, it is larger than the ingested file, or it is the same size and modified later. The next
    run can therefore repair a truncated download, and source files may be deleted once ingested.
    Files are ingested in `portions` batches, and completed batches survive an interrupted run.

    Returns each stream in the table with its `n_bytes` and its `change` in this run: `inserted`,
    `updated` or `kept`. Empty files are treated as failed downloads and skipped.
    """
    if portions < 1:
        raise ValueError("portions must be at least 1")
    output = resolve_output_path(spark, output, "audio.parquet")
    table = BucketedTable.to_write(
        spark, output, TABLES["audio"], STREAM_KEY, n_buckets
    )
    manifest = KeyedTable(spark, f"{output}/_files", _LANDED_FILES_SCHEMA, STREAM_KEY)

    file_version = F.struct("length", "modified_ns")
    stored_versions = manifest.read().select(*STREAM_KEY, file_version.alias("before"))
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(file_version > F.col("before"), "updated")
        .otherwise("kept")
    )
    batch_col = F.when(
        change_type != "kept", F.pmod(F.xxhash64(*STREAM_KEY), F.lit(portions))
    )
    files = choose_audio_files(spark, folder).join(stored_versions, STREAM_KEY, "full")
    files = files.withColumns({"change": change_type, "portion": batch_col})
    files, pending_batch_ids = materialize_with_metric(files, F.collect_set("portion"))

    for batch_id in sorted(pending_batch_ids):
        batch_files = files.where(F.col("portion") == batch_id)
        with scratch_scope(spark):
            # Write the manifest last, so a crash in between only re-ingests the batch next run.
            table.upsert(open_audio_files(folder, batch_files))
            manifest.upsert(manifest.next_commit(), batch_files)
    if not table.is_written():
        table.upsert(open_audio_files(folder, files.limit(0)))
    return files.select(
        *STREAM_KEY, "change", F.greatest("length", "before.length").alias("n_bytes")
    )
