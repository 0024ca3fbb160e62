"""Shared Spark session and test data fixtures."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import TaskContext
from pyspark.sql import SparkSession

from reelbook.settings import (
    BLOCK_ROWS,
    BUCKET_ROWS,
    FEW_ROWS,
    PASSAGE_CUES,
    STRIP_TERMS,
    TILE_ROWS,
)
from reelbook.workers.speech import load_stand_in
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that exercises large-table code paths on small inputs: groups span several
    blocks, automatic broadcast joins are disabled, and the UTC offset is not a whole hour.
    """
    session = spark.newSession()
    sizes = {
        BLOCK_ROWS: 3,
        BUCKET_ROWS: 8,
        PASSAGE_CUES: 2,
        TILE_ROWS: 3,
        STRIP_TERMS: 16,
    }
    for setting, value in (sizes | {FEW_ROWS: 2}).items():
        session.conf.set(setting.name, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(spark, tmp_path_factory):
    """Provide a factory that writes rows to landing tables and returns their directory.
    Tables that are not specified are written empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


class RecordingModel:
    """Spy around the stub speech model that writes one file per call, across all workers."""

    def __init__(self, folder: Path):
        self._folder = folder

        def load():
            model = load_stand_in()

            def transcribe(content):
                partition_id = TaskContext.get().partitionId()
                (folder / f"{uuid.uuid4().hex}.{partition_id}").write_bytes(content)
                return model(content)

            return transcribe

        self.load = load

    @property
    def heard(self) -> list[bytes]:
        return sorted(path.read_bytes() for path in self._folder.iterdir())

    @property
    def n_tasks(self) -> int:
        return len({path.suffix for path in self._folder.iterdir()})


@pytest.fixture
def model(tmp_path_factory):
    return RecordingModel(tmp_path_factory.mktemp("heard"))
