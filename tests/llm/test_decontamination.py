import re
from random import Random

import pytest

from reelbook.llm import queries
from reelbook.llm.decontamination import find_contamination, measure_contamination
from reelbook.plain_sql import plain_sql
from tests.comparing import assert_same_table, get_final_plan, run_sql
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    split_words,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def extract_terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def assert_matches_reference(spark, rows, items, ngram_size):
    items_by_ngram = {}
    for item_id, text in items:
        words = extract_terms(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    expected = []
    for doc_id, text, _ in rows:
        words = extract_terms(text)
        positions = set()
        matched_ids = set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + size])):
                    positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        expected.append(
            (doc_id, len(words), len(positions), sorted(positions), sorted(matched_ids))
        )

    result = measure_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), ngram_size
    )
    assert sort_rows(expected) == sort_rows(
        (*row[:3], [i for span in row.spans for i in range(*span)], row.item_ids)
        for row in result.drop("text_key").collect()
    )
    assert {bool(n_matched) for _, _, n_matched, _, _ in expected} == {False, True}


@pytest.mark.parametrize("length", [7, 10])
def test_finds_all_shared_ngrams_with_small_vocabulary(strained, length):
    rng = Random(length)

    def generate_text(min_words, max_words):
        return " ".join(rng.choices("ab", k=rng.randint(min_words, max_words)))

    rows = [(i, generate_text(0, 40), None) for i in range(300)] + [
        (300, "a " * 50, None)
    ]
    items = [(i, generate_text(length - 2, length + 4)) for i in range(12)] + [
        (12, "A, " * 12)
    ]
    assert_matches_reference(strained, rows, items, length)


def test_edge_case_rows_and_short_items_of_every_length(strained):
    words = split_words(generate_prose(5, 30_000))
    items = [(n, " - ".join(words[100 * n : 101 * n])) for n in range(13)]
    items += [
        (20, generate_prose(1)),
        (20, generate_prose(1)),
        (21, generate_prose(1)[50:200]),
        (None, generate_prose(2)),
        (22, None),
    ]
    items += [
        (23, "東京!😀"),
        (24, " ".join([*split_words(generate_prose(3))[:9], "differs"])),
        (25, "ünï"),
    ]
    assert_matches_reference(strained, make_edge_case_rows(), items, 10)


def test_empty_benchmark(strained):
    assert find_contamination(
        documents(strained, make_edge_case_rows()), make_benchmark_df(strained, [])
    ).isEmpty()


def test_no_documents(strained):
    benchmark = make_benchmark_df(strained, [(1, generate_prose(1))])
    assert measure_contamination(documents(strained, []), benchmark).isEmpty()


def test_sample_corpus_matches_sql_without_python_udfs(spark, small_dir):
    result = queries.benchmark_contamination(spark, small_dir)
    expected = run_sql(plain_sql("benchmark_contamination"), small_dir)
    assert_same_table(result.toArrow(), expected)
    assert any(expected["contaminated"].to_pylist())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(result)
    )
