"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A table written there survives the loss of any executor, is computed once however many actions
read it, and has a true size from which Spark chooses between a broadcast and a shuffle.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelbook.files import HadoopFileSystem, TemporaryFolder
from reelbook.settings import FEW_ROWS

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)
_session_scratch: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelbook-"))
    return sc.getCheckpointDir()


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return `output` if set, otherwise a unique path in the shared directory ending in `name`."""
    if output:
        return output.rstrip("/")
    return f"{get_shared_dir(spark)}/reelbook-output-{uuid.uuid4().hex}/{name}"


def resolve_new_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Resolve the output path for a new table, failing fast if it already exists."""
    path = resolve_output_path(spark, output, name)
    if HadoopFileSystem(spark).exists(path):
        raise FileExistsError(f"{path} already exists")
    return path


def _create_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    return HadoopFileSystem(spark).new_temporary_folder(
        get_shared_dir(spark), "reelbook-scratch-"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing `scratch_scope` or the application ends."""
    scratch_dir = _scoped_scratch.get() or _session_scratch.get(spark)
    if scratch_dir is None:
        scratch_dir = _session_scratch[spark] = _create_scratch_dir(spark).path
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so they do not accumulate in long runs."""
    with _create_scratch_dir(spark) as scratch_dir:
        token = _scoped_scratch.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as a new Parquet table at `path`, and return that table."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep(frame: DataFrame) -> DataFrame:
    """Eagerly materialize `frame` in scratch storage and return it with its lineage truncated."""
    return write_table(frame, new_scratch_path(frame.sparkSession))


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `frame` and observe an aggregate `metric` during the write. This avoids the
    extra Spark job needed to query the table afterwards."""
    observation = Observation()
    materialized_df = keep(frame.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]


def materialize_with_count(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `frame` and count its rows, or only those matching `condition` if given."""
    return materialize_with_metric(
        frame, F.count("*") if condition is None else F.count_if(condition)
    )


def materialize_narrow(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame of narrow rows. A small result is coalesced to one partition, so
    downstream aggregations avoid a shuffle."""
    materialized_df, n_rows = materialize_with_count(frame)
    return (
        materialized_df.coalesce(1) if n_rows <= FEW_ROWS.of(frame) else materialized_df
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return write_table(build(), path)


def run_iterations(
    state: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order and materialize the final result. Each intermediate result is deleted
    once the next is written, so at most two are stored regardless of the number of steps.
    """
    if not steps:
        return state
    with ExitStack() as cleanup_stack:
        for step in steps[:-1]:
            with cleanup_stack.pop_all():
                scratch_dir = cleanup_stack.enter_context(
                    _create_scratch_dir(state.sparkSession)
                )
                state = write_table(step(state), f"{scratch_dir}/state")
        return keep(steps[-1](state))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so that straggler tasks do not leave executors idle.

    Actions inherit the caller's job group and scratch scope. All finish before an error is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate tables.

    Intended for jobs whose result is small relative to those tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables. The job must return its written output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
