-- uses: transcription_queue
SELECT
    video_id,
    stream_no,
    greatest(coalesce(videos.length_s, 0), 0) AS seconds,
    (sum(seconds) OVER (ORDER BY view_count DESC NULLS LAST, video_id) - seconds)::BIGINT
        AS offset_s,
    offset_s // 36000 AS batch_no
FROM transcription_queue JOIN videos USING (video_id)
WHERE stream_no IS NOT NULL
