"""Test the quality and determinism of topic clustering, recommendations and model summaries."""

import math
import re
from collections import Counter, defaultdict

import pytest

from reelbook.plans.playlists.recommendations import playlist_recommendations
from reelbook.plans.transcripts.condensing import (
    summarize_hierarchically,
    model_summaries,
)
from reelbook.plans.transcripts.topics import (
    _compute_centroids,
    _assign_nearest_topics,
    transcript_topics,
)
from reelbook.workers.summarizer import load_extractive
from tests.comparing import get_formatted_plan, collect_sorted_rows, get_sql_rows
from tests.tables import make_df, make_playlist_rows, video


def compute_tfidf_vectors(data_dir):
    """Return the L2-normalized TF-IDF vector of each English transcript, keyed by video ID."""
    term_counts = defaultdict(dict)
    for video_id, outcome, term, n_uses in get_sql_rows("transcript_terms", data_dir):
        if outcome in ("en", "a.en"):
            term_counts[video_id][term] = n_uses
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    vectors = {}
    for video_id, terms in term_counts.items():
        weights = {
            term: n * math.log(len(term_counts) / doc_freq[term])
            for term, n in terms.items()
        }
        norm = math.hypot(*weights.values())
        vectors[video_id] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def mean_cosine_similarity(groups):
    """Return the mean cosine similarity of within-group unit vector pairs, excluding self-pairs."""
    total = n_pairs = 0
    for vectors in groups:
        vector_sum = Counter()
        for vector in vectors:
            vector_sum.update(vector)
        total += math.hypot(*vector_sum.values()) ** 2 - len(vectors)
        n_pairs += len(vectors) * (len(vectors) - 1)
    return total / n_pairs


def test_topics_are_coherent_and_independent_of_partitioning(
    spark, strained, sample_dir
):
    vectors = compute_tfidf_vectors(sample_dir)
    rows = collect_sorted_rows(transcript_topics(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(vectors)
    topics = defaultdict(list)
    for video_id, topic, label in rows:
        topics[topic, *label].append(vectors[video_id])

    assert sorted(topic for topic, *_ in topics) == list(range(12))
    for (_, *label), members in topics.items():
        assert len(members) <= len(rows) / 2
        assert len(set(label)) == 10
        assert all(any(term in member for member in members) for term in label)
    assert mean_cosine_similarity(topics.values()) > 2 * mean_cosine_similarity(
        [list(vectors.values())]
    )
    assert collect_sorted_rows(transcript_topics(strained, sample_dir)) == rows


def test_transcripts_with_identical_terms_share_topic(spark, land):
    texts = {"a": "Same words", "b": "same, words", "no term": "?!"}
    tracks = [(video_id, "en", text, None) for video_id, text in texts.items()]
    data_dir = land(videos=map(video, texts), caption_tracks=tracks)
    topics_df = transcript_topics(spark, data_dir, steps=1)
    assert collect_sorted_rows(topics_df) == [
        (video_id, 0, ["same", "words"]) for video_id in "ab"
    ]


def test_topic_assignment_considers_lowest_weight_centroid_term(spark):
    rows = [("wide", f"t{n}", 2000 - n) for n in range(1500)] + [("narrow", "other", 9)]
    weights_df = make_df(
        spark, [*rows, ("new", "t1499", 9)], "video_id string, term string, weight int"
    )
    topics_df = make_df(
        spark, [("narrow", 0), ("wide", 1)], "video_id string, topic int"
    )
    videos_df = make_df(spark, [("new", 0)], "video_id string, content_hash long")
    assert collect_sorted_rows(
        _assign_nearest_topics(
            videos_df, weights_df, _compute_centroids(weights_df, topics_df), 2
        )
    ) == [("new", 1)]


def test_topic_assignment_avoids_term_and_topic_shuffles_and_picks_last_topic_on_ties(
    strained,
):
    rows = [
        (video_id, "shared", weight) for video_id, weight in zip("abc", [5, 5, 1])
    ] + [("d", "own", 1)]
    weights_df = make_df(strained, rows, "video_id string, term string, weight int")
    topics_df = make_df(strained, zip("abc", range(3)), "video_id string, topic int")
    videos_df = make_df(
        strained, zip("abcd", [7] * 4), "video_id string, content_hash long"
    )
    assignments_df = _assign_nearest_topics(
        videos_df, weights_df, _compute_centroids(weights_df, topics_df), 4
    )
    assert not re.search(
        r"hashpartitioning\([^)]*(term|topic)#", get_formatted_plan(assignments_df)
    )
    assert collect_sorted_rows(assignments_df) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 3),
    ]


def test_recommends_cooccurring_videos_far_apart_in_playlist(spark, land):
    shared_ids = [f"s{n}" for n in range(30)]
    entries = make_playlist_rows("P", [*shared_ids, "hidden"])
    entries += make_playlist_rows(
        "Q", ["far", *(f"q{n}" for n in range(8)), *shared_ids, "hidden"]
    )
    entries += make_playlist_rows(
        "R", [*shared_ids, *(f"r{n}" for n in range(8)), "far", "hidden"]
    )
    entries += [
        entry
        for n in range(9)
        for entry in make_playlist_rows(f"O{n}", [f"o{n}", f"hit{n % 2}"])
    ]
    recommendations_df = playlist_recommendations(
        spark, land(collection_items=entries), top=1
    )
    assert collect_sorted_rows(recommendations_df)[0] == ("P", 1, "far", "hidden")


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    training = defaultdict(dict)
    for source_type, key, _, video_id in get_sql_rows("entries", data_dir):
        if source_type == "Playlist":
            training[key].setdefault(video_id)
    holdout = {
        key: videos.popitem()[0] for key, videos in training.items() if len(videos) >= 5
    }
    counts = Counter(video_id for videos in training.values() for video_id in videos)
    popular_ids = sorted(counts, key=lambda video_id: (-counts[video_id], video_id))

    rows = collect_sorted_rows(playlist_recommendations(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (key, n) for key in sorted(holdout) for n in range(1, 11)
    ]
    assert len({(key, video_id) for key, _, video_id, _ in rows}) == len(rows)
    for key, _, video_id, holdout_video_id in rows:
        assert video_id in counts and video_id not in training[key]
        assert holdout_video_id == holdout[key]

    def recommend_by_popularity(key):
        return [
            v for v in popular_ids[: len(training[key]) + 10] if v not in training[key]
        ][:10]

    hits = sum(video_id == holdout_video_id for *_, video_id, holdout_video_id in rows)
    assert hits > 2 * sum(
        holdout[key] in recommend_by_popularity(key) for key in holdout
    )


def test_holdout_videos_do_not_affect_recommendations(spark, strained, land):
    def get_recommendations(session, last):
        entries = (
            make_playlist_rows("P", f"abcd{last}a")
            + make_playlist_rows("Q", "cdxy")
            + make_playlist_rows("R", "zz")
        )
        recommendations_df = playlist_recommendations(
            session, land(collection_items=entries * 2)
        )
        return collect_sorted_rows(recommendations_df.drop("hidden_video_id"))

    expected = [("P", 1, "x"), ("P", 2, "y"), ("P", 3, "z")]
    assert (
        get_recommendations(spark, last="z")
        == get_recommendations(strained, last="n")
        == expected
    )


def test_hierarchical_summary_reads_all_words_in_order_within_context_window(strained):
    def load_model():
        def merge_ranges(text, n_words):
            """Merge consecutive ranges such as `0-3 4-7` into `0-7`; fail on any other input."""
            ranges = [
                [int(bound) for bound in word.split("-")] for word in text.split()
            ]
            assert len(ranges) <= 4
            assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
            return f"{ranges[0][0]}-{ranges[-1][1]}"

        return merge_ranges

    words = [f"{n}-{n}" for n in range(50)]
    rows = [("long", n, "\n".join(words[n : n + 7])) for n in range(0, 50, 7)]
    rows += [("short", 0, "0-0"), ("blank", 0, " ")]
    rows += [("bad", 0, " ".join([*words[:8], "unreadable"]))]
    passages_df = make_df(
        strained, rows, "video_id string, passage_no bigint, text string"
    )
    assert collect_sorted_rows(
        summarize_hierarchically(
            passages_df, load_model, summary_words=1, context_words=4
        )
    ) == [
        ("bad", 9, None, "invalid literal for int() with base 10: 'unreadable'"),
        ("long", 50, "0-49", None),
        ("short", 1, "0-0", None),
    ]


def test_extractive_model_selects_text_beyond_leading_words():
    text = "so um well hello everyone volcano lava volcano lava and that is it"
    assert load_extractive()(text, 4) == "volcano lava volcano lava"


def test_model_summaries_return_summary_or_error_for_every_video(spark, awkward_dir):
    transcripts = get_sql_rows("resolve_transcript", awkward_dir)
    rows = collect_sorted_rows(
        model_summaries(spark, awkward_dir, summary_words=5, context_words=40)
    )
    assert [row[:2] for row in rows] == [row[:2] for row in transcripts]
    for (*_, n_words, summary, error), (*_, transcript) in zip(rows, transcripts):
        words = (transcript or "").split()
        assert n_words == len(words)
        if words:
            assert error is None
            assert len(summary.split()) == min(5, len(words))
            assert set(summary.split()) <= set(words)
        else:
            assert (summary, error) == (
                None,
                "no_transcript" if transcript is None else "no_words",
            )


@pytest.mark.parametrize(
    "job", [transcript_topics, playlist_recommendations, model_summaries]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
