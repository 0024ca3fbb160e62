SELECT
    video_id,
    stream_no,
    regexp_replace(nullif(try(decode(content)), ''), '\x00+', ' ', 'g') AS text,
    CASE
        WHEN coalesce(octet_length(content), 0) = 0 THEN 'download_failed'
        WHEN text IS NULL THEN 'model_failed'
    END AS error
FROM audio
