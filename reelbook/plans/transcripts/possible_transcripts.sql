-- The transcript and summary that each stored or fetched video has if it is readable.
-- uses: pick_caption, clean_subtitle, pick_audio_stream, transcribe_audio
SELECT
    video_id,
    CASE
        WHEN fetch_error IS NOT NULL THEN 'caption_failed'
        WHEN clean_text <> '' THEN lang_code
        WHEN stream_no IS NULL THEN 'no_audio_stream'
        WHEN text IS NULL THEN coalesce(error, 'download_failed')
        ELSE 'speech'
    END AS outcome,
    fetch_error AS caption_error,
    CASE outcome WHEN lang_code THEN clean_text WHEN 'speech' THEN text END AS transcript,
    trim(regexp_replace(transcript, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS tidy,
    array_to_string(string_split(tidy, ' ')[:30], ' ') || '...' AS Summary
FROM (SELECT video_id FROM videos UNION SELECT video_id FROM video_fetches)
LEFT JOIN pick_caption USING (video_id)
LEFT JOIN clean_subtitle USING (video_id, lang_code)
LEFT JOIN pick_audio_stream USING (video_id)
LEFT JOIN transcribe_audio USING (video_id, stream_no)
