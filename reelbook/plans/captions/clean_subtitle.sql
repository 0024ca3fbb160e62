-- uses: cleaned_tracks
SELECT video_id, lang_code, clean_text FROM cleaned_tracks WHERE fetch_error IS NULL
