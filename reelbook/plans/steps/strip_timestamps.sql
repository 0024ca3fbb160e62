SELECT
    video_id,
    lang_code,
    regexp_replace(
        srt,
        '\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3} --> \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3}',
        '',
        'g'
    ) AS text
FROM caption_tracks
WHERE srt IS NOT NULL
