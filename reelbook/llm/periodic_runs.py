"""Detect periodic repetition, which is common in generated and scraped text.

A *run* is a maximal span of words with a smallest period q, meaning that words q positions apart
are equal. Runs are found by sparse dynamic programming over diagonals: in one scan of the words,
each word's earlier occurrences extend the diagonals for their lags, and a diagonal that is long
enough when it ends is a run. There is no limit on the period, words are compared exactly, and a
text of n words takes at most log n passes, however repetitive it is.
"""

from functools import partial

from pyspark.sql import DataFrame

from reelbook.llm.corpus import map_texts, select_texts
from reelbook.llm.workers.diagonals import PeriodicityRule, collapse_batches

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"


def find_periodic_runs(
    docs: DataFrame, rule: PeriodicityRule = PeriodicityRule()
) -> DataFrame:
    """Return each document's `n_words`, its `runs`, the `strongest` run and its `collapsed` text.

    Words are split on ASCII whitespace and indexed from 0. Runs may overlap or nest, and are sorted
    by `start`, then `period`. The strongest has the highest ratio of `length` to `period`, with
    ties going to the first. The collapsed text drops every word after the first period of a run and
    uses single spaces. A null or blank text has no words or runs, so `strongest` is null and
    `collapsed` is empty. Documents are processed independently, with no shuffle.
    """
    schema = f"doc_id long, n_words long, runs array<{_RUN_SCHEMA}>, strongest {_RUN_SCHEMA}, collapsed string"
    return map_texts(select_texts(docs), partial(collapse_batches, rule), schema)
