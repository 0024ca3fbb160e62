"""Bottom-k sketches of shingle sets and pairwise near-duplicate detection within a tile."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.workers.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    replace_text,
    slice_batches,
    to_numpy,
)
from reelbook.llm.workers.words import Words, hash_rows, factorize_rows

# Maximum number of cells of the set-by-element incidence matrix held in memory at once.
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate threshold and sketch parameters.

    Two texts are near duplicates if the Jaccard similarity of their `shingle_words`-word shingle
    sets is at least `percent`. A sketch holds a set's `sketch_size` smallest hashes. The sketch
    filters are tuned to keep the false-negative probability per pair below `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError("Sizes must be positive, and percent from 1 to 100")

    @property
    def most_differences(self) -> int:
        """Maximum number of hashes in a near-duplicate pair's union sketch found in only one set.

        Uses the Chernoff bound, which also holds for sampling without replacement.
        """
        k, p = self.sketch_size, 1 - self.percent / 100
        if p == 0:
            return 0
        for count in range(math.ceil(k * p), k):
            q = count / k
            divergence = q * math.log(q / p) + (1 - q) * math.log((1 - q) / (1 - p))
            if math.exp(-k * divergence) < self.miss_chance:
                return count - 1
        return k - 1

    def part_counts(self, size: int) -> list[int]:
        """Return part counts for a set's size class and, if it could hold a match, the next class.
        Each exceeds the largest symmetric difference with a near duplicate in that class.
        """
        upper_bound = 1
        while upper_bound < size:
            upper_bound = upper_bound * 100 // self.percent + 1
        can_match_next = size * 100 // self.percent > upper_bound
        bounds = [upper_bound, upper_bound * 100 // self.percent + 1][
            : 1 + can_match_next
        ]
        return [
            2 * bound * (100 - self.percent) // (100 + self.percent) + 1
            for bound in bounds
        ]


def sketch_batches(
    rule: SimilarityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with `n_shingles` and a bottom-k `sketch` in ascending order."""
    for batch in slice_batches(batches):
        words = Words.split(pc.ascii_lower(batch["text"]))
        hashes = hash_rows(
            words.shingle_columns(words.hashes(), rule.shingle_words)
        ).view(np.int64)
        offsets = lengths_to_offsets(words.shingle_counts(rule.shingle_words))
        shingle_sets = [
            _sorted_unique(hashes[start:stop]) for start, stop in pairwise(offsets)
        ]
        sketches = [values[: rule.sketch_size] for values in shingle_sets]
        yield replace_text(
            batch,
            n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
            sketch=to_list_array(
                np.concatenate(sketches), lengths_to_offsets(list(map(len, sketches)))
            ),
        )


def part_batches(
    rule: SimilarityRule, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each `sketch`, which must hold the full set, and emit one row per part with
    its signature (`part`), index (`part_no`) and a flag for the set's own size class (`is_own`).
    """
    for batch in batches:
        rows, signatures, is_own = [], [], []
        for row, sketch in enumerate(batch["sketch"]):
            hashes = hash_rows([np.full(1, seed), to_numpy(sketch.values)])
            for class_idx, n_parts in enumerate(rule.part_counts(len(hashes))):
                signatures.append(hash_rows([np.full(1, n_parts), np.arange(n_parts)]))
                np.add.at(
                    signatures[-1], ((hashes >> 32) % n_parts).astype(np.int64), hashes
                )
                rows.append(row)
                is_own.append(class_idx == 0)
        lengths = list(map(len, signatures))
        exploded = batch.drop_columns("sketch").take(np.repeat(rows, lengths))
        parts = {
            "part": np.concatenate(signatures).view(np.int64),
            "part_no": np.concatenate(list(map(np.arange, lengths))),
            "is_own": np.repeat(is_own, lengths),
        }
        yield pa.record_batch(
            dict(zip(exploded.schema.names, exploded.columns, strict=True)) | parts
        )


def screen_tile(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Find candidate near duplicates by `sketch` and label their connected components as `crowd`.

    Two sketches contain every hash in the union of their sets up to the smaller of their maximums.
    The fraction of this union sketch present in both sets estimates their Jaccard similarity.
    """
    sketches = tile["sketch"].combine_chunks()
    sizes = tile["n_shingles"].to_numpy()
    hashes = to_numpy(sketches.flatten())
    lengths = to_numpy(pc.list_value_length(sketches))
    offsets = lengths_to_offsets(lengths)
    intersections = _intersection_sizes(
        np.unique(hashes, return_inverse=True)[1], offsets
    )

    cutoffs = np.where(sizes > lengths, hashes[offsets[1:] - 1], np.iinfo(np.int64).max)
    counts = np.stack(
        [hashes[a:b].searchsorted(cutoffs, "right") for a, b in pairwise(offsets)]
    )
    unions = counts + counts.T - intersections
    differences = unions - intersections
    is_likely = differences * rule.sketch_size < (rule.most_differences + 1) * unions

    # The sketch difference and the size gap are both lower bounds on the symmetric difference.
    min_diffs = np.maximum(differences, np.abs(sizes[:, None] - sizes))
    is_possible = min_diffs * (100 + rule.percent) <= (sizes[:, None] + sizes) * (
        100 - rule.percent
    )

    labels = _components(is_likely & is_possible)
    labelled = tile.drop_columns(["sketch", "n_shingles"]).append_column(
        "crowd", pa.array(labels)
    )
    return labelled.filter(np.bincount(labels)[labels] > 1)


def link_crowd(rule: SimilarityRule, crowd: pa.Table) -> pa.Table:
    """Verify candidates by exact Jaccard similarity on the full `text`, using words, not hashes.
    Return each matched `node`, its component's smallest node (`root`) and a `reaches_hub` flag.
    """
    crowd = crowd.sort_by("node")
    nodes = crowd["node"].to_numpy()
    hubs = crowd["hub"].to_numpy()
    words = Words.split(pc.ascii_lower(crowd["text"].combine_chunks()))
    word_ids = np.arange(1, len(words.distinct) + 1)
    shingles = factorize_rows(words.shingle_columns(word_ids, rule.shingle_words))
    intersections = _intersection_sizes(
        shingles, lengths_to_offsets(words.shingle_counts(rule.shingle_words))
    )

    sizes = intersections.diagonal()
    roots = _components(
        100 * intersections >= rule.percent * (sizes[:, None] + sizes - intersections)
    )
    reaches_hub = np.isin(roots, roots[nodes == hubs])
    links = {
        "hub": hubs,
        "node": nodes,
        "root": nodes[roots],
        "reaches_hub": reaches_hub,
    }
    return pa.table(links).filter(np.bincount(roots)[roots] > 1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes. `elements` must be small non-negative integers."""
    n_sets = len(offsets) - 1
    elements, set_ids = np.divmod(
        _sorted_unique(elements * n_sets + parent_indices(offsets)), n_sets
    )
    sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(elements) > 1
    set_ids = set_ids[is_shared[elements]]
    elements = elements[is_shared[elements]]
    columns = np.cumsum(is_shared)[elements] - 1
    n_columns = int(is_shared.sum())
    counts = np.zeros((n_sets, n_sets), np.int64)
    block_width = max(_MATRIX_CELLS // n_sets, 1)
    for block_start in range(0, n_columns, block_width):
        start, stop = columns.searchsorted([block_start, block_start + block_width])
        incidence = np.zeros(
            (n_sets, min(block_width, n_columns - block_start)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - block_start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


def _components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    is_unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while is_unvisited.any():
        root = is_unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            labels[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return labels
