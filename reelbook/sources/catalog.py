"""Catalog of the landed tables for one video site."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelbook.files import HadoopFileSystem
from reelbook.operators.joins import semi_join, bloom_prefilter
from reelbook.sources.bucketed_tables import BucketedTable
from reelbook.sources.schemas import BUCKET_KEYS, LOOKUP_KEYS, TABLES
from reelbook.sources.stored_tables import COMMIT, AppendTable
from reelbook.sources.text_files import read_lines

_CAPTION_TABLES = ("caption_tracks", "caption_cues")


@dataclass(frozen=True)
class UrlFiles:
    """A text file with one URL per line, or a folder of such files."""

    path: str


Urls = Sequence[str | None] | UrlFiles | DataFrame | None


@dataclass(frozen=True)
class Catalog:
    """A folder of tables, each stored as a Parquet file or folder named `<name>.parquet`.

    The audio table is by far the largest and can be stored separately at `audio_path`. Tables
    written by `bucket_catalog` are detected from their folder layout and use bucketed lookups.
    """

    spark: SparkSession
    root: str
    wanted_videos: DataFrame | None = None
    audio_path: str | None = None
    _bucketed: dict[str, BucketedTable | None] = field(
        default_factory=dict, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self.wanted_videos is None or name not in _CAPTION_TABLES:
            return self._read(name)
        return self.around(name, self.wanted_videos)

    def around(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Prefilter a table without shuffling it. Like `having`, but may return false positives."""
        if table := self.bucketed(name):
            return table.having(keys_df)
        return bloom_prefilter(self._read(name), keys_df, LOOKUP_KEYS[name])

    def having(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows of a table that match `keys_df` on its `LOOKUP_KEYS`."""
        if table := self.bucketed(name):
            return table.having(keys_df)
        return semi_join(self._read(name), keys_df, LOOKUP_KEYS[name])

    def narrowed_to(self, videos: DataFrame) -> "Catalog":
        """Return a copy that prefilters caption scans to `videos`. False positives may remain."""
        return replace(self, wanted_videos=videos)

    def bucketed(self, name: str) -> BucketedTable | None:
        """Return the `BucketedTable` for `name`, or None if the table is not bucketed."""
        path = self.path(name)
        if path not in self._bucketed:
            layout = TABLES[name], BUCKET_KEYS[name]
            self._bucketed[path] = BucketedTable.at(self.spark, path, *layout)
        return self._bucketed[path]

    def catch_up(self) -> None:
        """Invalidate stale cache entries so that reads see the latest version of each bucketed
        table. Files are listed again only for tables that have changed."""
        for path, table in list(self._bucketed.items()):
            if table is None or table.is_outdated():
                del self._bucketed[path]

    def provisional(self, name: str) -> AppendTable:
        """Return the table of placeholder rows for failed calls that a harvest may still retry.
        Only its latest commit is valid, and it is included in reads of the main table.
        """
        return AppendTable(self.spark, f"{self.path(name)}/_provisional", TABLES[name])

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        if name == "audio" and self.audio_path:
            return self.audio_path
        return f"{self.root}/{name}.parquet"

    def read_seeds(self, urls: Urls = None) -> DataFrame:
        """Read the seed URLs as `request_id` and `url`, without deduplicating.

        `urls` can be a list (numbered from 0), `UrlFiles` (lines numbered from 1) or a DataFrame
        with those two columns. It defaults to the landed `url_requests` table.
        """
        if urls is None:
            urls = self["url_requests"]
        if isinstance(urls, DataFrame):
            return urls.select("request_id", "url")
        if isinstance(urls, UrlFiles):
            return read_lines(self.spark, urls.path).toDF("request_id", "url")
        if isinstance(urls, str):
            raise TypeError(
                "urls must be a list of URLs, UrlFiles or a DataFrame, not one string"
            )
        ids = pa.array(range(len(urls)), pa.int64())
        return self.spark.createDataFrame(
            pa.table({"request_id": ids, "url": pa.array(urls, pa.string())})
        )

    def check_schemas(self, names: Sequence[str]) -> None:
        """Validate the tables against their declared schemas, raising one error for all mismatches.

        Reading with a declared schema would silently fill a missing column with nulls.
        """
        errors = []
        for name in names:
            stored_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in StructType.fromDDL(TABLES[name]):
                expected = field.dataType.simpleString()
                actual = stored_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise ValueError("; ".join(errors))

    def _read(self, name: str) -> DataFrame:
        if bucketed := self.bucketed(name):
            return bucketed.read()
        df = self.spark.read.schema(TABLES[name]).parquet(self.path(name)).drop(COMMIT)
        if HadoopFileSystem(self.spark).is_folder(self.path(name)):
            provisional = self.provisional(name)
            for latest_commit in provisional.commits()[-1:]:
                df = df.unionByName(provisional.read_commit(latest_commit))
        return df
