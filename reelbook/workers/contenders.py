"""Prune rows that cannot rank in the top N of their group."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def contenders(
    key: str, score: str, n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top `n` rows per `key` by `score`, with ties. Scores must be non-null."""
    for batch in batches:
        group_ids = (
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        scores = batch[score].to_numpy()
        group_sizes = np.bincount(group_ids)
        sort_indices = np.lexsort((-scores, group_ids))
        cutoff_positions = (
            group_sizes.cumsum() - group_sizes + np.clip(n, 1, group_sizes) - 1
        )
        yield batch.filter(scores >= scores[sort_indices[cutoff_positions]][group_ids])
