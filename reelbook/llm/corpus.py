"""Helpers for reading document tables and dropping documents rejected by an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.operators.joins import anti_join, bloom_prefilter, bloom_rejected_rows

# Composite key of ID and text hash, which identifies a document even if IDs are null or duplicated.
DOCUMENT_KEYS = ["doc_id", "text_key"]

_KEY_BYTES = 16
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def hash_key(value: Column) -> Column:
    """Hash a string into a compact join or grouping key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, _KEY_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized, non-null `text`."""
    return docs.select(doc_id(), sanitize_text().alias("text"))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `DOCUMENT_KEYS`, sanitized non-null `text` and `extra_columns`."""
    return docs.select(
        doc_id(), _text_key(), sanitize_text().alias("text"), *extra_columns
    )


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` with a 4 MB batch limit, unless the session already sets a byte limit.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "4m")
    return df.mapInArrow(func, schema)


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the lowest hash (`lot`). A loose prefilter avoids a full sort."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.withColumn("lot", row_hash)
        .where(row_hash <= fraction * 2**63)
        .orderBy("lot")
        .limit(max_rows)
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct alongside `columns` to avoid column name collisions."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def drop_documents(
    docs: DataFrame, rejected: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Drop the documents in `rejected` and deduplicate those in `repeated`, matching on
    `DOCUMENT_KEYS`. All columns of `docs` are preserved.

    A Bloom filter on `doc_id` selects candidate rows, so all other rows bypass the shuffle.
    """
    ids = (rejected if repeated is None else rejected.unionByName(repeated)).select(
        "doc_id"
    )
    packed = pack_rows(docs, doc_id=doc_id())
    candidates = bloom_prefilter(packed, ids, ["doc_id"]).select("row.*")
    candidates = pack_rows(candidates, key=F.struct(doc_id(), _text_key()))
    rejected_keys = rejected.select(F.struct(*DOCUMENT_KEYS).alias("key"))
    if repeated is None:
        retained = anti_join(candidates, rejected_keys, ["key"])
    else:
        # Duplicates are dropped map-side before a single shuffle, which the join then reuses.
        retained = candidates.dropDuplicates(["key"]).join(
            rejected_keys.distinct(), "key", "left_anti"
        )
    return (
        bloom_rejected_rows(packed, ids, ["doc_id"])
        .select("row.*")
        .union(retained.select("row.*"))
    )


def _text_key() -> Column:
    return hash_key(sanitize_text()).alias("text_key")
