"""Parse raw JSON records into typed rows.

`from_json` coerces numbers to strings and ignores trailing text after an object, so it cannot
distinguish valid records from corrupt ones. Parsing to a variant preserves each field's type.
Spark's parser also rejects valid JSON with very large values or deep nesting, so long payloads
that it rejects fall back to a Python parser.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelbook.sources.text_files import read_lines
from reelbook.workers.strict_json import OK, parse_batches

# Payloads shorter than this cannot hit any of Spark's parser limits.
_MIN_OVERSIZED_LENGTH = 1000


def read_records(
    raw_df: DataFrame, fields: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Parse `payload`, adding a validation `status` and the `fields` (null unless it is `ok`).

    `fields` maps case-sensitive JSON field names to `string` or `bigint`. The status is
    `malformed` unless the payload is exactly one strict JSON object, `bad_type` if a non-null
    field has the wrong type, and `missing_key` if any of `keys` is null or empty.
    """
    variants = {
        name: F.try_variant_get("_json", f"$[0].{name}", "variant") for name in fields
    }
    values = {name: variants[name].try_cast(dtype) for name, dtype in fields.items()}
    type_mismatches = (
        ~F.schema_of_variant(variants[name]).isin("VOID", dtype.upper())
        for name, dtype in fields.items()
    )
    missing_keys = (F.coalesce(values[name], F.lit("")) == "" for name in keys)
    status = (
        F.when(~_is_single_json_object(), "malformed")
        .when(reduce(or_, type_mismatches), "bad_type")
        .when(reduce(or_, missing_keys), "missing_key")
        .otherwise(OK)
    )

    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',"'), _payload_sentinel(), F.lit('"]')
    )
    is_long = F.zeroifnull(F.octet_length("payload")) >= _MIN_OVERSIZED_LENGTH
    needs_fallback = is_long & F.isnull(F.try_parse_json(wrapped))

    parsed_df = raw_df.where(~needs_fallback).withColumn(
        "_json", F.try_parse_json(wrapped)
    )
    columns = (
        F.when(F.col("status") == OK, value).alias(name)
        for name, value in values.items()
    )
    typed_df = parsed_df.withColumn("status", status).select(
        *raw_df.columns, "status", *columns
    )
    schema = typed_df.schema.toNullable()
    fallback_parser = partial(parse_batches, fields, keys, to_arrow_schema(schema))
    return typed_df.union(
        raw_df.where(needs_fallback).mapInArrow(fallback_parser, schema)
    )


def read_record_files(
    spark: SparkSession, path: str, fields: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Apply `read_records` to a JSON Lines file or directory, adding each record's `line_no`.
    The raw `payload` is retained only for records whose status is not `ok`."""
    records_df = read_records(
        read_lines(spark, path).toDF("line_no", "payload"), fields, keys
    )
    return records_df.withColumn(
        "payload", F.when(F.col("status") != OK, F.col("payload"))
    )


def _payload_sentinel() -> Column:
    """Return a sentinel string that cannot occur in the payload. The parser stops after one value,
    so parsing `[payload, sentinel]` exposes trailing content, which displaces the sentinel.
    """
    return F.md5("payload")


def _is_single_json_object() -> Column:
    has_sentinel = F.try_variant_get("_json", "$[1]", "string") == _payload_sentinel()
    return F.coalesce(
        F.col("payload").rlike(r"\A[ \t\r\n]*\{") & has_sentinel, F.lit(False)
    )
