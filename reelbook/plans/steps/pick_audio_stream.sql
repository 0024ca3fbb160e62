SELECT video_id, stream_no, size_bytes
FROM media_streams
WHERE audio_only
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY stream_no) = 1
