from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from reelbook.operators.graphs import connected_components, resolve_chains
from reelbook.operators.similarity import SimilarSets
from reelbook.plans.playlists.rank import video_rank
from tests.comparing import collect_sorted_rows, get_sql_rows
from tests.tables import make_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = list(pairwise(range(301)))
    cycle_with_tail = [*pairwise(range(1000, 1100)), (1099, 1030), (2000, 2000)]
    resolved_df = resolve_chains(
        make_df(spark, chain + cycle_with_tail, "source int, target int")
    )
    assert collect_sorted_rows(resolved_df) == [
        *((source, 300, 300 - source) for source, _ in chain),
        *((source, None, None) for source, _ in cycle_with_tail),
    ]


def test_connected_components_handles_paths_stars_self_loops_and_reverse_edges(spark):
    path = list(pairwise(Random(0).sample(range(60), 60)))
    edges = [
        *path,
        *((199, leaf) for leaf in range(100, 130)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, min_node)
        for node, min_node in reference_connected_components(nodes, edges)
        if node != min_node
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize(("threshold", "min_shared"), [(0.5, 3), (0.3, 1)])
def test_similar_sets_match_brute_force_jaccard(strained, threshold, min_shared):
    rng = Random(2)
    unrelated = [{0, *rng.sample(range(60), rng.randrange(9))} for _ in range(60)]
    near_duplicates = [
        {*rng.sample(range(100, 110), 6), rng.randrange(60)} for _ in range(30)
    ]
    originals = unrelated + near_duplicates
    sets = dict(enumerate(rng.sample(originals + originals[::9] * 2, 110)))
    expected = [
        (a, b, len(sets[a]), len(sets[b]), n_shared)
        for a, b in combinations(sets, 2)
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
        and n_shared / len(sets[a] | sets[b]) >= threshold
    ]

    members = [(key, element) for key, elements in sets.items() for element in elements]
    members = make_df(strained, members + members[:9], "set_key int, element int")
    similar_sets = SimilarSets(members, threshold, min_shared)
    assert collect_sorted_rows(similar_sets.pairs()) == expected
    assert collect_sorted_rows(similar_sets.groups()) == reference_connected_components(
        sets, (pair[:2] for pair in expected)
    )


def test_video_rank_matches_reference_pagerank(spark, awkward_dir):
    playlists = defaultdict(list)
    for source_type, key, _, video_id in get_sql_rows("entries", awkward_dir):
        if source_type == "Playlist":
            playlists[key].append(video_id)
    edges = [
        (a, b) for videos in playlists.values() for a, b in pairwise(videos) if a != b
    ]
    nodes = sorted({video_id for videos in playlists.values() for video_id in videos})
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    assert any(out_degree[node] == 0 for node in nodes)

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for a, b in edges:
            contributions[b] += scores[a] / out_degree[a]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    assert collect_sorted_rows(video_rank(spark, awkward_dir)) == [
        (
            node,
            in_degree[node],
            out_degree[node],
            pytest.approx(scores[node], rel=1e-11),
        )
        for node in nodes
    ]


def test_video_rank_handles_empty_input(spark, empty_dir):
    assert video_rank(spark, empty_dir).isEmpty()
