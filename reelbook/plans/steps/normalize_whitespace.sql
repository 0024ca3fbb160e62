SELECT
    video_id,
    lang_code,
    trim(regexp_replace(srt, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS text
FROM caption_tracks
WHERE srt IS NOT NULL
