"""Detect periodic runs of words along the diagonals of a text's self-similarity matrix.

Word i and its earlier occurrence j form a *match* on the diagonal with *lag* i - j. A run of period
q is a sequence of consecutive matches on that diagonal, plus the q preceding words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelbook.llm.workers.ragged import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    replace_text,
    slice_batches,
    segment_sums,
)
from reelbook.llm.workers.words import Words, factorize_rows

# (word position, lag to an earlier occurrence, number of matching words ending at both positions)
Match = tuple[int, int, int]

_RUN_TYPE = pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
_MATCHES_PER_BATCH = 2**16


class Run(NamedTuple):
    """A span of `length` words from word index `start` that repeats every `period` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class PeriodicityRule:
    """The minimum word count (`least_words`) and repeat count (`least_turns`) of a run."""

    least_words: int = 24
    least_turns: int = 3

    def __post_init__(self):
        if self.least_turns < 3:
            raise ValueError("least_turns must be at least 3")

    def admits(self, length: int, period: int) -> bool:
        """Return whether a periodic span is long enough to count as a run."""
        return length >= max(self.least_words, self.least_turns * period)


def scan_diagonals(matches: Iterable[Match], rule: PeriodicityRule) -> Iterator[Run]:
    """Yield each run as soon as its diagonal ends. `matches` must be sorted by position.

    Tracks the current match count of every diagonal on which the latest word has a match.
    """
    active: dict[int, int] = {}
    stop = 0
    for position, occurrences in chain(groupby(matches, itemgetter(0)), [(-1, ())]):
        contiguous = active if position == stop else {}
        extended = {
            lag: contiguous.pop(lag, n_equal - 1) + 1 for _, lag, n_equal in occurrences
        }
        for lag, n_matches in active.items():
            if rule.admits(lag + n_matches, lag):
                yield Run(stop - n_matches - lag, lag + n_matches, lag)
        active, stop = extended, position + 1


def find_earlier_occurrences(words: Words) -> Iterator[Match]:
    """Yield the matches within each text that could be part of a run, sorted by batch position.

    Most matches are coincidental, so a diagonal becomes active only once its consecutive match
    count reaches its lag, rounded up to a power of two. Every run meets this threshold. Among the
    occurrences that share a context of that length, only the nearest is used, since no other lag
    can be a minimal period. Each word therefore has at most one match per power of two, even in a
    text that repeats a single word.
    """
    positions = np.arange(len(words.codes))
    contexts = factorize_rows([parent_indices(words.offsets), words.codes])
    match_chunks = [np.zeros((0, 3), np.int32)]
    width = 1
    while len(positions):
        contexts, positions = np.divmod(np.sort(contexts << 32 | positions), 2**32)
        is_repeat = np.diff(contexts, prepend=-1) == 0
        lags = np.diff(positions, prepend=0)
        is_match = is_repeat & (lags <= width) & (2 * lags > width)
        columns = np.broadcast_arrays(positions[is_match], lags[is_match], width)
        match_chunks.append(np.column_stack(columns).astype(np.int32))

        # A context of double the width can repeat only if both of its halves do.
        is_shared = is_repeat | np.roll(is_repeat, -1)
        context_ids = np.full(len(words.codes), -1)
        context_ids[positions[is_shared]] = contexts[is_shared]
        positions = (
            np.flatnonzero((context_ids[:-width] >= 0) & (context_ids[width:] >= 0))
            + width
        )
        contexts = factorize_rows(
            [context_ids[positions - width], context_ids[positions]]
        )
        width *= 2

    matches = np.concatenate(match_chunks)
    order = np.argsort(matches[:, 0])
    for start in range(0, len(order), _MATCHES_PER_BATCH):
        yield from zip(
            *matches[order[start : start + _MATCHES_PER_BATCH]].T.tolist(), strict=True
        )


def collapse_batches(
    rule: PeriodicityRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `n_words`, `runs`, `strongest` (most repeated run) and `collapsed`."""
    for batch in slice_batches(batches):
        words = Words.split(batch["text"])
        runs = sorted(
            scan_diagonals(find_earlier_occurrences(words), rule), key=itemgetter(0, 2)
        )
        bounds = np.searchsorted([run.start for run in runs], words.offsets).tolist()
        runs_by_text = [
            [run._replace(start=run.start - offset) for run in runs[start:stop]]
            for offset, (start, stop) in zip(
                words.offsets.tolist(), pairwise(bounds), strict=False
            )
        ]
        yield replace_text(
            batch,
            n_words=words.lengths,
            runs=pa.array(runs_by_text, pa.list_(_RUN_TYPE)),
            strongest=pa.array(
                [
                    max(text_runs, key=_repeat_count, default=None)
                    for text_runs in runs_by_text
                ],
                _RUN_TYPE,
            ),
            collapsed=_collapse_runs(words, runs),
        )


def _repeat_count(run: Run) -> Fraction:
    return Fraction(run.length, run.period)


def _collapse_runs(words: Words, runs: list[Run]) -> pa.Array:
    """Rebuild the texts, dropping the words after the first period of each run."""
    keep_mask = np.ones(len(words.codes), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    retained_words = to_list_array(
        words.distinct.take(words.codes[keep_mask]),
        lengths_to_offsets(segment_sums(keep_mask, words.offsets)),
    )
    return pc.binary_join(retained_words, pa.scalar(" ", words.distinct.type))
