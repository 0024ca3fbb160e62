"""Compute term frequencies per passage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

TERM_COUNTS_SCHEMA = "video_id string, term string, n_uses long, is_first boolean"


def count_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct term in each input row's `terms`, with its count in `n_uses`.

    `is_first` flags the first row emitted for each input row.
    """
    for batch in batches:
        terms = batch["terms"].flatten().dictionary_encode()
        parent_indices = batch["terms"].value_parent_indices().to_numpy()
        n_terms = len(terms.dictionary)
        pair_keys, counts = np.unique(
            parent_indices * n_terms + terms.indices.to_numpy(), return_counts=True
        )
        row_indices, term_indices = np.divmod(pair_keys, n_terms)
        yield pa.record_batch(
            {
                "video_id": batch["video_id"].take(row_indices),
                "term": terms.dictionary.take(term_indices),
                "n_uses": counts,
                "is_first": np.diff(row_indices, prepend=-1) > 0,
            }
        )
