from random import Random
from unittest import mock

from reelbook.plans.playlists import recommendations
from tests.comparing import collect_sorted_rows
from tests.tables import make_df


def test_small_clusters_are_ranked_locally_and_match_distributed_ranking(
    spark, strained
):
    rng = Random(0)
    video_ids = [f"v{n}" for n in range(25)]
    playlists = {f"P{n}": rng.sample(video_ids, 3 + n % 9) for n in range(30)}
    rows = [
        (key, *entry)
        for key, videos in playlists.items()
        for entry in enumerate(videos)
    ]

    def run_recommender(session):
        training_df = make_df(
            session, rows, "collection_key string, index long, video_id string"
        )
        rank_videos = recommendations._rank_videos
        with mock.patch.object(
            recommendations, "_rank_videos", wraps=rank_videos
        ) as distributed_rank_spy:
            recommendations_df = recommendations.recommend_videos(
                training_df, training_df, top=3, clusterings=12
            )
        return (
            collect_sorted_rows(recommendations_df),
            distributed_rank_spy.call_args.args[0].count(),
        )

    recommendation_rows, n_shuffled = run_recommender(strained)
    assert len(recommendation_rows) == 90 and n_shuffled > len(rows)
    assert run_recommender(spark) == (recommendation_rows, 0)
