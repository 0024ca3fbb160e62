-- uses: cues
WITH timed AS (
    SELECT
        *,
        [
            printf(
                '%02d:%02d:%02d,%03d', ms // 3600000, ms // 60000 % 60, ms // 1000 % 60, ms % 1000
            )
            FOR ms IN [greatest(start_ms, 0), greatest(end_ms, 0)]
        ] AS times
    FROM cues
)
SELECT
    video_id,
    lang_code,
    count(*) AS n_cues,
    string_agg(
        concat(cue_no, E'\n', times[1], ' --> ', times[2], E'\n', text), E'\n\n' ORDER BY cue_no
    ) AS srt
FROM timed
GROUP BY ALL
