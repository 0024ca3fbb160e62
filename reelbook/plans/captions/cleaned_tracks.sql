-- Every track, failed or not, with its whole text cleaned.
-- uses: render_srt
SELECT video_id, lang_code, srt, fetch_error, clean_text
FROM (
    SELECT
        caption_tracks.*,
        coalesce(caption_tracks.srt, render_srt.srt, '') AS whole,
        regexp_replace(whole, '(?m)^\p{Nd}+[\t-\r\x1c-\x1f\x85\pZ]*$', '', 'g') AS no_numbers,
        regexp_replace(
            no_numbers,
            '\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3} --> \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3}',
            '',
            'g'
        ) AS no_times,
        regexp_replace(no_times, '<[^>]+>', '', 'g') AS no_tags,
        trim(regexp_replace(no_tags, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS clean_text
    FROM caption_tracks LEFT JOIN render_srt USING (video_id, lang_code)
)
