-- uses: drop_failed, pick_caption, clean_subtitle
SELECT video_id, if(lang_code IS NULL, 'no_caption', 'empty_caption') AS reason
FROM drop_failed
LEFT JOIN pick_caption USING (video_id)
LEFT JOIN clean_subtitle USING (video_id, lang_code)
WHERE lang_code IS NULL OR clean_text = ''
