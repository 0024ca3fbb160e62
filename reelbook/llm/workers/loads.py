"""Balance shard loads with longest-processing-time (LPT) scheduling."""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

_QUOTA_COLUMNS = ("group_size", "shard", "first_rank", "n_groups")
_QUOTAS_PER_BATCH = 2**16


class ShardLoads:
    """A min-heap of shards ordered by load, with ties broken by the lowest shard ID."""

    def __init__(self, n_shards: int):
        self._heap = [(0, shard) for shard in range(n_shards)]

    def place(self, size: int, count: int) -> Counter[int]:
        """Assign `count` groups of `size`, each to the least loaded shard. Return shard counts."""
        assigned = (
            self._fill_level(size, count) if count > 32 * len(self._heap) else Counter()
        )
        for _ in range(count - assigned.total()):
            load, shard = self._heap[0]
            heapq.heapreplace(self._heap, (load + size, shard))
            assigned[shard] += 1
        return +assigned

    def _fill_level(self, size: int, count: int) -> Counter[int]:
        """Bulk-assign groups by water-filling to the highest reachable load level. Equivalent to
        assigning them one at a time from the heap, and leaves fewer groups than shards.
        """

        def groups_needed(load: int, level: int) -> int:
            return max(0, (level - load + size - 1) // size)

        def total_groups_needed(level: int) -> int:
            return sum(groups_needed(load, level) for load, _ in self._heap)

        min_load = self._heap[0][0]
        levels = range(min_load, min_load + count * size + 1)
        level = levels[bisect_right(levels, count, key=total_groups_needed) - 1]
        assigned = Counter(
            {shard: groups_needed(load, level) for load, shard in self._heap}
        )
        self._heap = sorted(
            (load + assigned[shard] * size, shard) for load, shard in self._heap
        )
        return assigned


def schedule_sizes(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert (`group_size`, `count`) rows, sorted by descending size, into shard quotas. Each
    quota assigns `n_groups` groups of that size to `shard`, starting at rank `first_rank`.
    """
    loads = ShardLoads(n_shards)

    def generate_quotas() -> Iterator[tuple[int, int, int, int]]:
        for batch in batches:
            for row in batch.to_pylist():
                first_rank = 0
                for shard, n_groups in loads.place(
                    row["group_size"], row["count"]
                ).items():
                    yield row["group_size"], shard, first_rank, n_groups
                    first_rank += n_groups

    quotas = generate_quotas()
    while rows := list(islice(quotas, _QUOTAS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), names=_QUOTA_COLUMNS
        )
