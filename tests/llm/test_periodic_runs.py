import hashlib
from fractions import Fraction
from itertools import count
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelbook.llm.periodic_runs import find_periodic_runs
from reelbook.llm.queries import periodic_run_digests
from reelbook.llm.workers.diagonals import (
    PeriodicityRule,
    collapse_batches,
    find_earlier_occurrences,
    scan_diagonals,
)
from reelbook.llm.workers.words import Words
from tests.comparing import get_formatted_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    split_words,
)


def brute_force_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, smallest period) for each maximal run by trying every period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for stop in range(period, len(words) + 1):
            if stop == len(words) or words[stop] != words[stop - period]:
                if stop - start >= max(min_words, min_repeats * period):
                    periods.setdefault((start, stop - start), period)
                start = stop - period + 1
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_digests(doc_id, words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def search(texts, rule=PeriodicityRule()):
    batches = collapse_batches(rule, [pa.record_batch({"text": texts})])
    rows = [row for batch in batches for row in batch.to_pylist()]
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=4),
    lambda inner: st.builds(
        lambda a, b, n: ((a + b) * n)[:200], inner, inner, st.integers(1, 5)
    ),
    max_leaves=8,
)


@settings(max_examples=400)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.sampled_from([1, 24]),
    st.integers(3, 4),
)
def test_runs_match_brute_force(texts, min_words, min_repeats):
    actual = search(
        [" ".join(text) for text in texts], PeriodicityRule(min_words, min_repeats)
    )
    expected = [brute_force_runs(text, min_words, min_repeats) for text in texts]
    assert actual == [
        (runs, collapsed(t, runs)) for t, runs in zip(texts, expected, strict=True)
    ]


@pytest.mark.parametrize("period", [1, 7, 8, 9, 16, 17, 33])
def test_minimum_run_length_boundary(period):
    words = [f"w{i % period}" for i in range(max(24, 3 * period))]
    at_minimum, below_minimum = search([" ".join(words), " ".join(words[1:])])
    assert (at_minimum[0], below_minimum[0]) == ([(0, len(words), period)], [])


def test_yields_run_as_soon_as_its_diagonal_ends():
    infinite_matches = (
        (position, 1 if position < 30 else 2, 1) for position in count(1)
    )
    assert next(scan_diagonals(infinite_matches, PeriodicityRule())) == (0, 30, 1)


@pytest.mark.parametrize("unit", ["a ", "a " * 30_000 + "b ", "a b a a b "], ids=len)
def test_match_count_is_linear_for_highly_repetitive_text(unit):
    period = len(unit.split())
    words = Words.split(pa.array([unit * (150_005 // period)]))
    matches = list(find_earlier_occurrences(words))
    assert len(matches) < 2 * len(words.codes)
    assert (0, len(words.codes), period) in scan_diagonals(matches, PeriodicityRule())


def test_detects_very_long_period(spark):
    docs = documents(
        spark, [(1, "first " + f"{generate_prose(1, 20_000)}\n" * 3, None)]
    )
    (row,) = find_periodic_runs(docs).collect()
    assert row.runs == [row.strongest] == [(1, 60_000, 20_000)]
    assert row.collapsed.split(" ") == [
        "first",
        *split_words(generate_prose(1, 20_000)),
    ]


def test_edge_case_rows_and_ties(strained):
    random_text = " ".join(Random(0).choices(["x", "y", "x y x"], [8, 1, 1], k=600))
    rows = (
        make_edge_case_rows()[:-1]
        + [(20, "x y " * 24 + "z " * 24, None), (21, "é\té\n" * 20, "a")] * 2
    )
    rows += [(22, random_text, None), (23, "A a " * 11 + "A", None)]
    expected = sort_rows(
        reference_digests(doc_id, split_words(text)) for doc_id, text, _ in rows
    )
    assert (
        collect_sorted_rows(periodic_run_digests(documents(strained, rows))) == expected
    )
    assert [row[2:5] for row in expected if row[0] == 20] == [(0, 48, 2)] * 2
    assert periodic_run_digests(documents(strained, [])).isEmpty()


def test_documents_are_not_shuffled(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert "Exchange" not in get_formatted_plan(periodic_run_digests(docs))
