-- uses: cues
WITH en AS (SELECT * FROM cues WHERE lang_code = 'en'),
vi AS (SELECT * FROM cues WHERE lang_code = 'vi'),
partners AS (
    SELECT
        video_id,
        en.cue_no,
        vi.cue_no AS vi_cue_no,
        vi.text AS vi_text,
        least(en.end_ms, vi.end_ms) - greatest(en.start_ms, vi.start_ms) AS overlap_ms
    FROM en JOIN vi USING (video_id)
    WHERE overlap_ms > 0
    QUALIFY row_number() OVER (PARTITION BY video_id, en.cue_no ORDER BY -overlap_ms, vi.cue_no) = 1
)
SELECT video_id, cue_no, start_ms, end_ms, text AS en_text, vi_cue_no, vi_text, overlap_ms
FROM en LEFT JOIN partners USING (video_id, cue_no)
WHERE video_id IN (SELECT video_id FROM vi)
