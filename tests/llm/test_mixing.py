import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from reelbook.llm import queries
from reelbook.llm.mixing import assign_copies, mix_documents
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    split_words,
)


def reference_targets(sizes, weights, total):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (total - sum(targets.values())) / (
            sum(weights[name] for name in uncapped) or 1
        )
        capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if weights[name] * scale > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: weights[name] * scale for name in uncapped}
        targets, uncapped = targets | capped, uncapped - capped.keys()


def assert_balanced(mixed, rows, weights, budget=1):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    assert sort_rows(
        (row.doc_id, row.size, row.source_size) for row in mixed
    ) == sort_rows(
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    )
    for row in mixed:
        by_source[row.source].append(row)
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for source, target in reference_targets(
        sizes, weights, budget * sizes.total()
    ).items():
        source_rows = by_source[source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5, abs=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        log_rates_per_word = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-99 < row.rate < 3
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


def test_edge_case_rows_with_capped_unweighted_and_skewed_sources(strained):
    rng = Random(0)
    rows = make_edge_case_rows() + [
        (20, None, "wordless"),
        (21, generate_prose(0), "unweighted"),
    ]
    rows += [
        (100 + i, generate_prose(i, int(rng.lognormvariate(4, 1))), "hot")
        for i in range(150)
    ]
    rows += [(300 + i, generate_prose(0), "ties") for i in range(40)] + [
        (400, generate_prose(5, 5000), "c")
    ]
    weights = Counter(
        {"a": 50, "b": 0.1, "c": 2, None: 1, "hot": 3, "ties": 2, "wordless": 9}
    )
    weight_table = [(name, float(weight)) for name, weight in weights.items()] + [
        ("absent", 7.0)
    ]
    docs = documents(strained, rows)
    weight_table = strained.createDataFrame(weight_table, ["source", "weight"])

    mixed = assign_copies(docs, weight_table, budget=0.8).collect()
    assert_balanced(mixed, rows, weights, budget=0.8)

    resampled = mix_documents(docs.repartition(5), weight_table, budget=0.8)
    assert resampled.columns == docs.columns
    copies = Counter(row.doc_id for row in mixed for _ in range(row.copies))
    assert Counter(row.doc_id for row in resampled.collect()) == copies


def test_copy_counts_of_duplicate_rows_are_rounded_separately(strained):
    rows = [(n, generate_prose(n, 10), source) for n, source in enumerate("abc")] * 1000
    docs = documents(strained, rows)
    mixed = assign_copies(docs, (5, 2, 1)).collect()
    assert_balanced(mixed, rows, {"a": 5, "b": 2, "c": 1})
    docs_with_row_id = docs.withColumn("own", F.monotonically_increasing_id())
    source_counts = mix_documents(docs_with_row_id, (5, 2, 1)).groupBy("source").count()
    assert collect_sorted_rows(source_counts) == [("a", 1875), ("b", 750), ("c", 375)]


def test_empty_input(strained):
    assert assign_copies(documents(strained, []), (5, 2, 1)).isEmpty()


def test_assigns_weights_round_robin_in_code_point_order_nulls_last(strained):
    sources = ["B", "a", "a10", "a2", "￿", "😀", None]
    rows = [(i, generate_prose(i, 10 + i), sources[i % 7]) for i in range(70)]
    mixed = assign_copies(documents(strained, rows), (5, 2, 1)).collect()
    assert_balanced(mixed, rows, dict(zip(sources, [5, 2, 1, 5, 2, 1, 5], strict=True)))


def test_sample_corpus_is_balanced_without_python_udfs(spark, small_dir, sample_rows):
    result = queries.source_mix(spark, small_dir)
    sources = sorted({source for *_, source in sample_rows})
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    assert_balanced(result.collect(), sample_rows, weights)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_final_plan(result)
    )
