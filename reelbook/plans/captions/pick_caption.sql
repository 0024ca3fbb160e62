SELECT
    video_id,
    lang_code,
    list_position(['en', 'vi', 'a.en', 'a.vi'], lang_code) AS preference,
    fetch_error
FROM caption_tracks
WHERE preference IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY preference) = 1
