-- uses: lookup_video, video_info, summarize_videos
WITH chosen AS (
    SELECT
        source_type,
        collection_key,
        row_number() OVER (
            PARTITION BY source_type, collection_key ORDER BY view_count DESC, min(item_no)
        )::INTEGER AS place,
        video_id
    FROM lookup_video
    WHERE reason IS NULL
    GROUP BY source_type, collection_key, video_id, view_count
    QUALIFY place <= 5
)
SELECT chosen.*, Title, Duration, Views, Summary
FROM chosen JOIN video_info USING (video_id) JOIN summarize_videos USING (video_id)
