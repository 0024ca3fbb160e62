"""Find each interval's longest overlap among many other intervals in O(n log² n) time."""

import numpy as np
import pyarrow as pa


def best_of_each_kind(left: pa.Table, right: pa.Table) -> pa.Table:
    """Pair each `left` row with up to four `right` candidates, including its longest overlap.

    A right interval contains the left one, is contained in it, or extends past one end. In each
    case the ranking depends only on the right interval, so it reduces to a minimum query.
    """
    left_starts, left_ends = (
        _field_to_numpy(left["left"], name) for name in ("start_ms", "end_ms")
    )
    right_spans = right["right"]
    right_starts, right_ends, ids = (
        _field_to_numpy(right_spans, name) for name in ("start_ms", "end_ms", "id")
    )
    lengths = right_ends.view(np.uint64) - right_starts.view(np.uint64)
    # Bitwise NOT reverses integer ordering without the risk of overflow.
    overlap_cases = [
        (right_starts, ~right_ends, left_starts, ~left_ends, ids),
        (~right_starts, right_ends, ~left_starts, left_ends, ~lengths),
        (right_starts, right_ends, left_starts, left_ends, ~right_ends),
        (~right_starts, ~right_ends, ~left_starts, ~left_ends, right_starts),
    ]
    pairs = []
    for xs, ys, x_limits, y_limits, costs in overlap_cases:
        cost_order = np.lexsort([ids, costs])
        match_ranks = _find_first_within_limits(
            xs[cost_order], ys[cost_order], x_limits, y_limits
        )
        matched_indices = np.flatnonzero(match_ranks < len(cost_order))
        candidates = right_spans.take(cost_order[match_ranks[matched_indices]])
        pairs.append(left.take(matched_indices).append_column("right", candidates))
    return pa.concat_tables(pairs)


def _find_first_within_limits(
    xs: np.ndarray, ys: np.ndarray, x_limits: np.ndarray, y_limits: np.ndarray
) -> np.ndarray:
    """Return the first point index within each pair of inclusive limits, or `len(xs)` if none.

    Sorted by x, the points within an x limit form a prefix that decomposes into power-of-two
    blocks. Each block is sorted by y and holds a running minimum of the point indices.
    """
    n = len(xs)
    x_order, sorted_ys = np.argsort(xs), np.sort(ys)
    n_within_x = xs[x_order].searchsorted(x_limits, "right")
    n_within_y = sorted_ys.searchsorted(y_limits, "right")
    y_ranks = sorted_ys.searchsorted(ys[x_order])
    first_indices = np.full(len(x_limits), n)
    for level in range(n.bit_length()):
        offsets = (np.arange(n) >> level) * n
        order = np.argsort(offsets + y_ranks)
        running_min = np.minimum.accumulate(x_order[order] - offsets) + offsets

        active_queries = np.flatnonzero(n_within_x >> level & 1)
        blocks = (n_within_x[active_queries] >> level) - 1
        stops = (offsets + y_ranks[order]).searchsorted(
            blocks * n + n_within_y[active_queries]
        )
        block_min = np.where(stops > blocks << level, running_min[stops - 1], n)
        first_indices[active_queries] = np.minimum(
            first_indices[active_queries], block_min
        )
    return first_indices


def _field_to_numpy(spans: pa.ChunkedArray, name: str) -> np.ndarray:
    return spans.combine_chunks().field(name).to_numpy()
