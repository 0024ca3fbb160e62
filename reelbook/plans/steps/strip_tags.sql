SELECT
    video_id,
    lang_code,
    regexp_replace(srt, '<[^>]+>', '', 'g') AS text
FROM caption_tracks
WHERE srt IS NOT NULL
