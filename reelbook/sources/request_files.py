"""Read URL requests from CSV files partitioned by arrival date (`landed_day=YYYY-MM-DD`)."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.sources.schemas import TABLES

DAY_PARTITION_PREFIX = "landed_day="

# Files have a header and escape quotes by doubling. An empty field is null; "" is an empty string.
REQUEST_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all request records, with their `landed_day` partition and source `file`.

    `rejected` is null for valid records and holds the CSV text of those that violate the schema
    or lack an id or timestamp. The CSV parser only validates the columns that a query reads, so
    materialize the full result before filtering it.
    """
    records_df = (
        spark.read.schema(f"{TABLES['url_requests']}, rejected string, landed_day date")
        .options(
            **REQUEST_DIALECT, multiLine=True, columnNameOfCorruptRecord="rejected"
        )
        # The parser substitutes this sentinel for empty fields, distinguishing them from "".
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )
    is_incomplete = (
        F.isnull("request_id") | F.isnull("requested_at") | F.isnull("landed_at")
    )
    fields = F.struct("request_id", "url", "requested_at", "landed_at")
    csv_text = F.to_csv(
        fields, {name: str(value) for name, value in REQUEST_DIALECT.items()}
    )
    return records_df.withColumns(
        {
            "rejected": F.coalesce("rejected", F.when(is_incomplete, csv_text)),
            "file": F.col("_metadata.file_path"),
        }
    )
