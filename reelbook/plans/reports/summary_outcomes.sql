-- uses: expand_collections, video_info, resolve_transcript
SELECT
    coalesce(source_type, 'all') AS source_type,
    coalesce(outcome, 'all') AS outcome,
    count(*) AS n_rows,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT video_id) AS n_videos,
    list_sum([v.length_s FOR v IN list(DISTINCT struct_pack(video_id, length_s))])::BIGINT
        AS total_length_s
FROM expand_collections
SEMI JOIN video_info USING (video_id)
JOIN videos USING (video_id)
JOIN resolve_transcript USING (video_id)
GROUP BY CUBE (expand_collections.source_type, resolve_transcript.outcome)
HAVING count(*) > 0
