-- uses: entries, video_info, summarize_videos
SELECT
    collection_key,
    item_no,
    video_info.* EXCLUDE (video_id),
    source_type AS Source_Type,
    Summary
FROM entries JOIN video_info USING (video_id) JOIN summarize_videos USING (video_id)
