"""Shared helpers for running user-supplied models and clients."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

Model = TypeVar("Model")


def cache_per_worker(
    sc: SparkContext, load_model: Callable[[], Model]
) -> Callable[[], Model]:
    """Return a loader that caches the model across a Python worker's consecutive tasks in a stage.

    Each worker retains its own copy of a broadcast variable between tasks, so one is used as the cache.
    """
    cache = sc.broadcast([])

    def get_or_load() -> Model:
        if not cache.value:
            cache.value.append(load_model())
        return cache.value[0]

    return get_or_load


def format_error(error: Exception) -> str:
    """Return the exception's message sanitized to valid UTF-8, or its class name if it has none."""
    return str(error).encode(errors="replace").decode() or type(error).__name__
