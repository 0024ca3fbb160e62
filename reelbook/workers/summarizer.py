"""Text summarization models and batch inference.

Jobs take a *loader*: a picklable zero-argument function that returns a summarizer. The summarizer
takes a text and a word count, and returns a summary of about that length.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from reelbook.workers.models import format_error

Summarizer = Callable[[str, int], str]
SummarizerLoader = Callable[[], Summarizer]


def load_extractive() -> Summarizer:
    """Load a heuristic summarizer that extracts the window densest in long, repeated words."""

    def summarize(text: str, n_words: int) -> str:
        words = text.split()
        if len(words) <= n_words:
            return " ".join(words)
        word_counts = Counter(word.lower() for word in words)
        weights = [len(word) * min(word_counts[word.lower()] - 1, 3) for word in words]
        start = int(np.convolve(weights, np.ones(n_words, int), "valid").argmax())
        return " ".join(words[start : start + n_words])

    return summarize


def summarize_batches(
    n_words: int, load_summarizer: SummarizerLoader, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with its summary, or with null and a `model_error` if the model fails.

    Rows with a null `text` have already failed upstream and pass through unchanged.
    """
    get_model = cache(load_summarizer)

    def summarize(text: str | None) -> dict[str, bytes | str | None]:
        if text is None:
            return {}
        model = get_model()
        try:
            return {"text": " ".join(model(text, n_words).split()).encode()}
        except Exception as error:
            return {"text": None, "model_error": format_error(error)}

    for batch in batches:
        rows = [row | summarize(row["text"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)
