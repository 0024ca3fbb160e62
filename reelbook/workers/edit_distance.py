"""Bit-parallel computation of Levenshtein matrix tiles, one row at a time.

Adjacent cells differ by -1, 0 or 1, so tile borders are delta-encoded as one byte per cell: the
delta plus one. The recurrence is from Myers, "A Fast Bit-Vector Algorithm for Approximate String
Matching Based on Dynamic Programming", 1999.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

FALLS, LEVEL, RISES = 0, 1, 2


def solve_tile(
    row_terms: Sequence[str],
    column_terms: Sequence[str],
    top: bytes | None,
    left: bytes | None,
) -> tuple[bytes, bytes]:
    """Compute a tile's bottom and right borders. `top` or `left` is None at the matrix boundary."""
    width = len(column_terms)
    mask = (1 << width) - 1
    match_masks: dict[str, int] = defaultdict(int)
    for column, term in enumerate(column_terms):
        match_masks[term] |= 1 << column

    h_pos, h_neg = (
        (mask, 0) if top is None else (_pack_bits(top, RISES), _pack_bits(top, FALLS))
    )
    right = bytearray()
    for term, left_delta in zip(
        row_terms, left or bytes([RISES]) * len(row_terms), strict=True
    ):
        matches = match_masks.get(term, 0)
        matches_with_carry = matches | (left_delta == FALLS)
        diagonal_zero = (
            ((matches_with_carry & h_pos) + h_pos) ^ h_pos
        ) | matches_with_carry
        v_pos = ((h_neg | ~(diagonal_zero | h_pos)) & mask) << 1 | (left_delta == RISES)
        v_neg = (h_pos & diagonal_zero) << 1 | (left_delta == FALLS)
        right.append(LEVEL + (v_pos >> width) - (v_neg >> width))
        matches_or_neg = matches | h_neg
        h_pos = (v_neg | ~(matches_or_neg | v_pos)) & mask
        h_neg = v_pos & matches_or_neg
    return (
        LEVEL + _unpack_bits(h_pos, width) - _unpack_bits(h_neg, width)
    ).tobytes(), bytes(right)


def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve each tile, replacing its input columns with `bottom`, `right` and `rise`, the sum of
    the deltas along the bottom border."""
    input_columns = ["down", "across", "top", "left"]
    for batch in batches:
        tiles = zip(*(batch[name] for name in input_columns), strict=True)
        borders = [solve_tile(*(value.as_py() for value in tile)) for tile in tiles]
        bottoms = [bottom for bottom, _ in borders]
        delta_sums = [sum(bottom) - LEVEL * len(bottom) for bottom in bottoms]
        yield (
            batch.drop_columns(input_columns)
            .append_column("bottom", pa.array(bottoms, pa.binary()))
            .append_column(
                "right", pa.array([right for _, right in borders], pa.binary())
            )
            .append_column("rise", pa.array(delta_sums, pa.int64()))
        )


def _pack_bits(border: bytes, delta_code: int) -> int:
    bits = np.packbits(np.frombuffer(border, np.uint8) == delta_code, bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def _unpack_bits(vector: int, width: int) -> np.ndarray:
    packed = np.frombuffer(vector.to_bytes(width // 8 + 1, "little"), np.uint8)
    return np.unpackbits(packed, count=width, bitorder="little")
