-- uses: transcription_queue
WITH stored AS (
    SELECT video_id, stream_no, coalesce(octet_length(content), 0) AS n_bytes FROM audio
)
SELECT
    video_id,
    stream_no,
    CASE WHEN n_bytes > 0 THEN 'ready' WHEN n_bytes = 0 THEN 'failed' ELSE 'missing' END AS status,
    n_bytes
FROM transcription_queue LEFT JOIN stored USING (video_id, stream_no)
WHERE stream_no IS NOT NULL
UNION ALL
SELECT video_id, stream_no, 'unneeded', n_bytes
FROM stored ANTI JOIN transcription_queue USING (video_id, stream_no)
