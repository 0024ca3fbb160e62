"""Run a user-supplied model in a dedicated stage with its own resource profile."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.resource import (
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelbook.workers.models import cache_per_worker


@dataclass(frozen=True)
class WithResources:
    """A model loader with a resource `profile` for its tasks, usable wherever a loader is accepted.

    The profile applies only to the inference stage, so the surrounding scans and joins reserve no
    GPU and run at full parallelism. Requires a Standalone, YARN or Kubernetes cluster, plus
    dynamic allocation if the profile requests its own executors.
    """

    load: Callable[[], Callable]
    profile: ResourceProfile

    @classmethod
    def per_task(
        cls, loader: Callable, *, cpus: int = 1, gpus: float = 0
    ) -> "WithResources":
        """Request `cpus` and `gpus` for each inference task on the job's existing executors."""
        requests = TaskResourceRequests().cpus(cpus)
        if gpus:
            requests = requests.resource("gpu", gpus)
        return cls(loader, ResourceProfileBuilder().require(requests).build)

    def __call__(self) -> Callable:
        return self.load()


def run_model(
    df: DataFrame,
    batch_fn: Callable,
    loader: Callable[[], Callable],
    schema: StructType | str,
) -> DataFrame:
    """Map `df` with `batch_fn(loader, arrow_batches)`, loading the model once per worker."""
    loader, profile = (
        (loader.load, loader.profile)
        if isinstance(loader, WithResources)
        else (loader, None)
    )
    cached_loader = cache_per_worker(df.sparkSession.sparkContext, loader)
    return df.mapInArrow(partial(batch_fn, cached_loader), schema, profile=profile)
