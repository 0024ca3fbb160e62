-- uses: cleaned_cues, pick_caption
WITH chapters AS (
    SELECT
        video_id,
        floor(start_ms / 300000)::BIGINT AS chapter_no,
        lang_code,
        min(start_ms) AS start_ms,
        string_split(string_agg(clean_text, ' ' ORDER BY cue_no), ' ') AS words
    FROM cleaned_cues JOIN pick_caption USING (video_id, lang_code)
    WHERE fetch_error IS NULL AND clean_text <> ''
    GROUP BY ALL
)
SELECT
    * EXCLUDE (words),
    len(words) AS n_words,
    array_to_string(words[:30], ' ') || '...' AS Summary
FROM chapters
