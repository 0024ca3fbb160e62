"""Test that skew-aware operators split hot keys and match their naive equivalents."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.operators.intervals import find_longest_overlaps
from reelbook.operators.joins import (
    many_to_many_join,
    lookup,
    bloom_prefilter,
    salted_lookup,
)
from reelbook.operators.ranking import top_n_per_group
from reelbook.operators.sequences import (
    Sequences,
    count_before,
    rechunk_arrays,
    max_before,
    min_after,
    sum_before,
)
from reelbook.settings import TILE_ROWS
from reelbook.workers.overlaps import best_of_each_kind
from tests.comparing import get_final_plan, collect_sorted_rows
from tests.tables import make_df


@pytest.mark.parametrize(
    "cut",
    [
        lambda df: Sequences.by_position(df, ["key"], "position"),
        lambda df: Sequences.by_range(df, ["key"], ["position"]),
    ],
    ids=["by_position", "by_range"],
)
def test_blocked_scans_match_sequential_scan_per_group(strained, cut):
    rng = Random(0)
    positions_by_key = {
        "hot": range(-50, 50),
        "sparse": [-(2**63), 0, 10**9, 2**63 - 1],
        "lone": [4],
    }
    rows, expected = [], []
    for key, positions in positions_by_key.items():
        values = rng.choices([None, None, *range(-9, 9)], k=len(positions))
        for n, row in enumerate(zip([key] * len(positions), positions, values)):
            preceding = [value for value in values[:n] if value is not None]
            following = [value for value in values[n + 1 :] if value is not None]
            extrema = max(preceding, default=None), min(following, default=None)
            rows.append(row)
            expected.append((*row, n, sum(preceding), *extrema))

    value = F.col("value")
    sequences = cut(
        make_df(strained, rows, "key string, position bigint, value bigint")
    )
    scanned = sequences.scan(
        index=count_before(),
        total=sum_before(value),
        high=max_before(value),
        low=min_after(value),
    )
    assert collect_sorted_rows(scanned.rows) == sorted(expected)
    assert (
        max(
            Counter(
                (row[0], row[-1]) for row in collect_sorted_rows(sequences.blocked)
            ).values()
        )
        < 50
    )


def test_rechunk_arrays_preserves_items_and_order(strained):
    rows = [
        ("a", 9, list(range(3, 11))),
        ("a", -4, [0, 1, 2]),
        ("a", 0, []),
        ("b", 0, None),
    ]
    passages_df = make_df(
        strained, rows, "key string, passage_no bigint, items array<int>"
    )
    assert collect_sorted_rows(rechunk_arrays(passages_df, "key", "items", 4)) == [
        ("a", 0, [0, 1, 2, 3]),
        ("a", 1, [4, 5, 6, 7]),
        ("a", 2, [8, 9, 10]),
    ]


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.name, 10)
    keys = ["hot"] * 100 + ["cold", None]
    left_df = make_df(
        session, [*enumerate(keys), (0, "hot"), (0, "left only")], "a int, key string"
    )
    right_df = make_df(session, enumerate(keys), "b int, key string")
    joined_rows = collect_sorted_rows(
        many_to_many_join(left_df, right_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 4


def test_salted_lookup_distributes_matched_and_unmatched_hot_keys(strained):
    keys = ["hot"] * 90 + ["hot and unknown"] * 90 + ["cold", "unknown"] + [None] * 9
    df = make_df(strained, enumerate(keys), "n int, key string")
    lookup_df = make_df(
        strained, [("hot", 1), ("cold", 2), ("unused", 3)], "key string, value int"
    )
    joined_rows = collect_sorted_rows(
        salted_lookup(df, lookup_df, ["key"]).withColumn("task", F.spark_partition_id())
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    for key in ("hot", "hot and unknown"):
        assert {row[-1] for row in joined_rows if row[0] == key} == {0, 1, 2}


def test_lookup_between_aggregations_uses_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") < 30_000, 0).otherwise(F.col("id"))
    df = (
        session.range(60_000, numPartitions=8)
        .select(key, F.xxhash64("id"))
        .toDF("key", "x")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("x"), F.max("count"))
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).select(F.col("id").cast("string").alias("key"), "id")
    filtered_df = bloom_prefilter(df, df.where("id < 50000").select("key"), ["key"])
    assert filtered_df.where("id < 50000").count() == 50_000
    assert filtered_df.count() < 50_100


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") > 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (1, False, 2),
        (2, False, 1),
        (998, True, 2),
        (999, True, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def find_best_overlap(span, candidates):
    overlaps = [
        (max(span[0], start) - min(span[1], end), span_id)
        for start, end, span_id in candidates
    ]
    negated_overlap, span_id = min(overlaps, default=(0, None))
    return (span_id, -negated_overlap) if negated_overlap < 0 else None


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_longest_overlaps_match_brute_force(request, session):
    rng = Random(0)
    session = request.getfixturevalue(session)

    def make_random_span():
        start = rng.choice([1, 2**14, 2**18]) * rng.randrange(-20, 20)
        length = rng.choice([-5, 0, 9, 2**14, 2**14 + 1, 10**6, 10**15])
        return rng.choice("ab"), start, start + length

    left = {make_random_span() for _ in range(80)}
    right = [(*make_random_span(), span_id) for span_id in range(80)]
    expected = [
        (key, *bounds, *best)
        for key, *bounds in left
        if (
            best := find_best_overlap(
                bounds, [row[1:] for row in right if row[0] == key]
            )
        )
    ]
    schema = "key string, start_ms bigint, end_ms bigint"
    input_dfs = make_df(session, left, schema), make_df(
        session, right, f"{schema}, id bigint"
    )
    assert collect_sorted_rows(find_longest_overlaps(*input_dfs, ["key"])) == sorted(
        expected
    )


SPANS = st.lists(
    st.sets(st.integers(-9, 9), min_size=2, max_size=2).map(sorted), min_size=1
)


@given(SPANS, SPANS)
def test_dense_cell_candidates_are_bounded_and_include_best_overlap(left, right):
    fields, right = ["start_ms", "end_ms", "id"], [
        (*span, n) for n, span in enumerate(right)
    ]
    input_tables = (
        pa.table({side: [dict(zip(fields, span)) for span in spans]})
        for side, spans in {"left": left, "right": right}.items()
    )
    pairs = best_of_each_kind(*input_tables).to_pylist()
    assert len(pairs) <= 4 * len(left)
    for span in left:
        matches = (
            pair["right"] for pair in pairs if pair["left"] == dict(zip(fields, span))
        )
        candidates = [map(match.get, fields) for match in matches]
        assert find_best_overlap(span, candidates) == find_best_overlap(span, right)
