-- uses: lookup_video
WITH reach AS (
    SELECT author, count(DISTINCT collection_key) AS n_playlists
    FROM lookup_video
    WHERE reason IS NULL AND source_type = 'Playlist'
    GROUP BY ALL
)
SELECT
    videos.author,
    count(*) AS n_videos,
    sum(view_count)::BIGINT AS total_views,
    median(length_s) AS median_length_s,
    first(video_id ORDER BY view_count DESC, video_id) AS top_video_id,
    coalesce(any_value(n_playlists), 0) AS n_playlists
FROM videos LEFT JOIN reach ON reach.author IS NOT DISTINCT FROM videos.author
WHERE fetch_error IS NULL AND length_s IS NOT NULL AND view_count IS NOT NULL
GROUP BY ALL
