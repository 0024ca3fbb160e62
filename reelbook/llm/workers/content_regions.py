"""Extract the main content of HTML pages using the text-to-tag ratio of each line."""

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa

from reelbook.llm.workers.html_lines import Element, Line, LineParser
from reelbook.llm.workers.markup_hints import Hints
from reelbook.llm.workers.ragged import replace_text, slice_batches

# Gaussian smoothing kernel with a standard deviation of 1.
_RADIUS = 3
_KERNEL = np.exp(-0.5 * np.arange(-_RADIUS, _RADIUS + 1) ** 2)

# Cap on characters per tag. A line at this ratio is clearly prose, so higher values add no signal.
_PROSE_RATIO = 100


def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the HTML in the `text` column with its main content as plain text."""
    parser = LineParser()
    for batch in slice_batches(batches):
        pages = (
            select_main_lines(*parser.parse(html)) for html in batch["text"].to_pylist()
        )
        texts = ["\n".join(line.text for line in lines) for lines in pages]
        yield replace_text(batch, text=pa.array(texts, pa.string()))


def select_main_lines(lines: list[Line], blocks: list[Element]) -> list[Line]:
    """Return the lines whose smoothed ratio, scaled by markup hints, is in the upper cluster."""
    char_counts = np.array([line.n_own_chars for line in lines], float)
    ratios = np.minimum(
        char_counts / [max(line.n_tags, 1) for line in lines], _PROSE_RATIO
    )
    hints = Hints.of(lines, blocks, char_counts * ratios)
    if hints is None:
        return []
    weights = char_counts * hints.factors
    density = np.log1p(smooth(ratios, hints.places, weights) * hints.factors)
    return list(compress(lines, density > two_means_threshold(density, weights)))


def smooth(
    values: np.ndarray, positions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Apply weighted Gaussian smoothing to `values` at ascending integer `positions`. The
    weighting pulls a short line's value toward those of the long lines around it."""
    weighted_sum, total_weight = (
        np.convolve(np.bincount(positions, terms), _KERNEL)[_RADIUS + positions]
        for terms in (values * weights, weights)
    )
    return weighted_sum / np.maximum(total_weight, np.finfo(float).tiny)


def two_means_threshold(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted 2-means decision boundary with the lower centroid fixed at 0. Fixing
    the centroid avoids splitting a page that has no boilerplate."""
    order = np.argsort(-values)
    order = order[weights[order] > 0]
    cum_weight = np.cumsum(weights[order])
    cum_total = np.cumsum((values * weights)[order])
    best_split = np.argmax(cum_total**2 / cum_weight)
    return cum_total[best_split] / cum_weight[best_split] / 2
