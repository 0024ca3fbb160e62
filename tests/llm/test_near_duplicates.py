from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelbook.llm import near_duplicates, queries
from reelbook.llm.near_duplicates import (
    BLOCK_TEXTS,
    SimilarityRule,
    find_near_duplicates,
)
from reelbook.llm.workers.sketches import part_batches
from reelbook.plain_sql import plain_sql
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    documents,
    brute_force_clusters,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def apply_random_edits(text, n_edits, rng):
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y", "x y"])
    return " ".join(words)


@pytest.fixture
def small_blocks(strained):
    strained.conf.set(BLOCK_TEXTS.name, 8)
    yield strained
    strained.conf.unset(BLOCK_TEXTS.name)


def test_clusters_match_brute_force(small_blocks):
    rng = Random(0)
    variants = [
        apply_random_edits(
            generate_prose(n_words, n_words), rng.randint(1, n_words // 25), rng
        )
        for n_words in (70, 700)
        for _ in range(60)
    ]
    chain = [generate_prose(11, 200)]
    for _ in range(20):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    boilerplate = [
        f"{generate_prose(12, 80)} {generate_prose(100 + n, n)}" for n in range(1, 40)
    ]
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 16 falls below it.
    boundary_cases = [
        " ".join(f"w{k}_{i}" for i in range(n)) for k in (18, 19) for n in (k, 22)
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        *boundary_cases,
        "ONE",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = make_edge_case_rows() + [
        (100 + i, text, None) for i, text in enumerate(texts)
    ]

    clusters = find_near_duplicates(
        documents(small_blocks, rows), SimilarityRule(3, 85)
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force_clusters(rows, 3, 85)]
    assert collect_sorted_rows(clusters.drop("text_key")) == expected


def test_long_shared_template_avoids_all_pairs_comparison(small_blocks, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tiles_for_strays")
    unique_suffixes = [
        " ".join(f"w{page}_{i}" for i in range(20 + 3 * page)) for page in range(70)
    ]
    rows = [
        (page, f"{generate_prose(0, 600)} {suffix}", None)
        for page, suffix in enumerate(unique_suffixes)
    ]
    clusters = find_near_duplicates(documents(small_blocks, rows))
    expected = brute_force_clusters(rows, 5, 80)
    assert collect_sorted_rows(clusters.drop("text_key", "kept")) == expected
    assert 16 < len({min_id for *_, min_id in expected}) < 54


@pytest.fixture
def n_seats(monkeypatch):
    """Record the number of tile rows passed to each `_link_tiles` call."""
    link_tiles = near_duplicates._link_tiles
    counts = []

    def count_and_link_tiles(tiles, **kwargs):
        counts.append(tiles.count())
        return link_tiles(tiles, **kwargs)

    monkeypatch.setattr(near_duplicates, "_link_tiles", count_and_link_tiles)
    return counts


def generate_templated_texts(n_texts, rng):
    """Yield texts in which every fifth word has four variants.

    Every tenth text is a near-duplicate of the previous one.
    """
    variants = []
    for index in range(n_texts):
        if index % 10 == 9:
            variants[rng.randrange(20)] = variants[rng.randrange(20)] = "a"
        else:
            variants = rng.choices("abcd", k=20)
        words = [f"w{i}{variants[i // 5] * (i % 5 == 2)}" for i in range(100)]
        yield " ".join(words[: 100 - index % 4])


def test_templated_texts_avoid_all_pairs_comparison(spark, n_seats):
    session = spark.newSession()
    session.conf.set(BLOCK_TEXTS.name, 16)
    rows = [
        (*row, None) for row in enumerate(generate_templated_texts(1200, Random(3)))
    ]
    clusters = find_near_duplicates(documents(session, rows), SimilarityRule(3, 85))
    expected = brute_force_clusters(rows, 3, 85)
    assert collect_sorted_rows(clusters.drop("text_key", "kept")) == expected
    assert sum(doc_id != min_id for doc_id, _, min_id in expected) >= 100
    assert max(n_seats) < 25 * len(rows)


@given(st.integers(1, 400), st.sampled_from([50, 80, 85, 100]), st.data())
def test_near_duplicate_pair_shares_a_sketch_partition(n_shared, threshold_pct, data):
    n_different = n_shared * (100 - threshold_pct) // threshold_pct
    split_at = data.draw(st.integers(0, n_different))
    sketches = [
        list(range(split_at + n_shared)),
        list(range(split_at, n_different + n_shared)),
    ]
    pair = pa.record_batch({"node": [0, 1], "sketch": sketches})
    parts = pa.Table.from_batches(
        part_batches(SimilarityRule(percent=threshold_pct), 0, [pair])
    )
    part_stats = parts.group_by("part").aggregate(
        [("node", "count_distinct"), ("is_own", "any")]
    )
    assert (2, True) in collect_sorted_rows(part_stats.drop_columns("part"))


def test_variants_just_below_threshold_take_linear_work(small_blocks, n_seats):
    rng = Random(1)
    original = [f"w{i}" for i in range(60)]
    texts = [original, original[4:], original[:-4]]
    for variant in range(600):
        positions = rng.sample(range(6, 54, 3), 2 if variant % 3 else 1)
        texts.append(
            [
                f"own{variant}" if i in positions else word
                for i, word in enumerate(original)
            ]
        )
    rows = [(i, " ".join(words), None) for i, words in enumerate(texts)]

    clusters = find_near_duplicates(
        documents(small_blocks, rows), SimilarityRule(3, 85)
    )
    assert collect_sorted_rows(
        clusters.drop("text_key", "kept")
    ) == brute_force_clusters(rows, 3, 85)
    assert sum(n_seats) < 12 * len(rows)


def test_outlier_shares_tile_with_every_size_compatible_member(small_blocks):
    rng = Random(2)
    members = [
        (
            node % 2,
            node,
            rng.choice([1, 1, 3, 20]),
            *rng.choices(range(50, 58), k=2),
            is_outlier,
        )
        for node, is_outlier in enumerate(rng.choices([True, False], k=160))
    ]
    schema = "hub long, node long, places long, size long, largest_partner long, is_stray boolean"
    members_df = small_blocks.createDataFrame(members, schema)
    tiles_by_node = defaultdict(set)
    for hub, node, tile in near_duplicates._tiles_for_strays(members_df).collect():
        tiles_by_node[node].add((hub, tile))
    for left, right in combinations(members_df.collect(), 2):
        sizes_compatible = (
            left.size <= right.largest_partner and right.size <= left.largest_partner
        )
        if (
            sizes_compatible
            and left.hub == right.hub
            and (left.is_stray or right.is_stray)
        ):
            assert tiles_by_node[left.node] & tiles_by_node[right.node]


def test_sample_corpus_matches_sql(spark, small_dir):
    expected = run_sql(plain_sql("near_duplicate_classes"), small_dir)
    assert_same_table(
        queries.near_duplicate_classes(spark, small_dir).toArrow(), expected
    )
    assert not all(expected["kept"].to_pylist())


def test_lower_false_negative_rate_allows_more_differences():
    assert SimilarityRule(percent=100).most_differences == 0
    assert (
        26
        < SimilarityRule(miss_chance=1e-3).most_differences
        < SimilarityRule().most_differences
        < 64
    )
    with pytest.raises(ValueError):
        SimilarityRule(percent=0)
