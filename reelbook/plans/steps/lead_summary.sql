-- uses: cleaned_tracks
SELECT
    video_id,
    lang_code,
    array_to_string(string_split(clean_text, ' ')[:30], ' ') || '...' AS text
FROM cleaned_tracks
WHERE srt IS NOT NULL
