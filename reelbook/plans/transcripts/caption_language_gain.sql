-- uses: needs_transcription, clean_subtitle
WITH spare AS (
    SELECT lang_code, length_s, count(*) OVER (PARTITION BY video_id) AS n_spare
    FROM needs_transcription JOIN videos USING (video_id) JOIN clean_subtitle USING (video_id)
    WHERE clean_text <> ''
)
SELECT
    lang_code,
    count(*) AS n_videos,
    count(*) FILTER (n_spare = 1) AS n_sole,
    sum(greatest(coalesce(length_s, 0), 0))::BIGINT AS saved_seconds
FROM spare
GROUP BY ALL
