"""Spark settings that limit how much data a task processes at a time for a single key.

They affect only how work is partitioned, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session configuration."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value of this setting in the Spark session of `df`."""
        value = int(df.sparkSession.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be at least 1, not {value}")
        return value


# Spark's shuffle partition count, passed explicitly where work is compute-heavy for its data size.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Number of positions of a collection or track sorted in one window partition.
BLOCK_ROWS = Setting("spark.reelbook.blockRows", 16_384)

# Maximum number of values (rows times columns) broadcast for a table's hot keys.
BROADCAST_VALUES = Setting("spark.reelbook.broadcastValues", 1_048_576)

# Rows per bucket of a stream's stored results. Looking up one row reads its entire bucket.
BUCKET_ROWS = Setting("spark.reelbook.bucketRows", 65_536)

# Row count up to which grouping narrow rows in a single task is faster than shuffling them.
FEW_ROWS = Setting("spark.reelbook.fewRows", 65_536)

# Number of cues from one track concatenated into each text passage.
PASSAGE_CUES = Setting("spark.reelbook.passageCues", 1_024)

# Rows per side in one tile of a many-to-many join.
TILE_ROWS = Setting("spark.reelbook.tileRows", 1_024)

# Terms per side in one tile of an edit-distance matrix.
STRIP_TERMS = Setting("spark.reelbook.stripTerms", 32_768)
