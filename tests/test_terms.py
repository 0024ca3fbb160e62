import pyarrow as pa

from reelbook.operators.joins import lookup_with_hot_key_broadcast
from reelbook.operators.terms import compute_tf_idf
from reelbook.settings import BROADCAST_VALUES
from reelbook.workers.contenders import contenders
from tests.comparing import get_formatted_plan, collect_sorted_rows
from tests.tables import make_df


def test_tf_idf_aggregates_passages_without_sort_merge_join(strained):
    rows = [
        ("long", "a A, ab"),
        ("long", "a b"),
        ("short", "b b"),
        ("mute", None),
        ("signs", "?!"),
    ]
    weights = compute_tf_idf(make_df(strained, rows, "video_id string, text string"))
    assert "SortMergeJoin" not in get_formatted_plan(weights)
    result_df = weights.selectExpr(
        "video_id", "term", "n_uses", "n_videos", "round(score / ln(2), 9)"
    )
    assert collect_sorted_rows(result_df) == [
        ("long", "a", 3, 1, 3),
        ("long", "ab", 1, 1, 1),
        ("long", "b", 1, 2, 0),
        ("short", "b", 2, 2, 0),
    ]


def test_lookup_matches_keys_too_rare_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_VALUES.name, 4)
    lookup_df = make_df(session, zip("abcd", [3, 1, 1, 1]), "term string, n int")
    joined_df = lookup_with_hot_key_broadcast(
        make_df(session, "aaabcdx", "term string"), lookup_df, ["term"], "n"
    )
    assert collect_sorted_rows(joined_df) == [("a", 3)] * 3 + [
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_top_k_candidates_include_ties_and_small_groups():
    batch = pa.record_batch({"key": list("abaaa"), "score": [2.0, 0.0, 1.0, 3.0, 2.0]})
    candidates = pa.Table.from_batches(
        contenders("key", "score", 2, [batch, batch[:0]])
    )
    assert collect_sorted_rows(candidates) == [("a", 2), ("a", 2), ("a", 3), ("b", 0)]
