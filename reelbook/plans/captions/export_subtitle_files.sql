-- uses: render_srt
WITH texts AS (
    SELECT
        video_id,
        lang_code,
        fetch_error,
        if(fetch_error IS NULL, nullif(coalesce(caption_tracks.srt, render_srt.srt), ''), NULL) AS srt
    FROM caption_tracks
    LEFT JOIN render_srt USING (video_id, lang_code)
)
SELECT
    video_id,
    lang_code,
    CASE
        WHEN fetch_error IS NOT NULL THEN 'caption_failed'
        WHEN srt IS NULL THEN 'empty'
        ELSE 'written'
    END AS status,
    strlen(srt) AS n_bytes,
    sha256(srt) AS content_sha256
FROM texts
