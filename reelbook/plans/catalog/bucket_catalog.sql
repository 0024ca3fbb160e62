WITH keys (table_name, n_rows) AS (
    SELECT 'collection_items', count(DISTINCT item_no)
    FROM collection_items GROUP BY source_type, collection_key
    UNION ALL SELECT 'videos', 1 FROM videos GROUP BY video_id
    UNION ALL SELECT 'caption_tracks', count(DISTINCT lang_code) FROM caption_tracks GROUP BY video_id
    UNION ALL SELECT 'caption_cues', count(DISTINCT (lang_code, cue_no))
    FROM caption_cues GROUP BY video_id
    UNION ALL SELECT 'media_streams', count(DISTINCT stream_no) FROM media_streams GROUP BY video_id
    UNION ALL SELECT 'audio', 1 FROM audio GROUP BY video_id, stream_no
)
SELECT table_name, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_keys, max(n_rows) AS most_rows
FROM keys
GROUP BY table_name
