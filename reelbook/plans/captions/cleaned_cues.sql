-- Every cue with its text cleaned on its own.
-- uses: cues
SELECT video_id, lang_code, cue_no, start_ms, end_ms, clean_text
FROM (
    SELECT
        *,
        coalesce(text, '') AS whole,
        regexp_replace(whole, '(?m)^\p{Nd}+[\t-\r\x1c-\x1f\x85\pZ]*$', '', 'g') AS no_numbers,
        regexp_replace(
            no_numbers,
            '\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3} --> \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2},\p{Nd}{3}',
            '',
            'g'
        ) AS no_times,
        regexp_replace(no_times, '<[^>]+>', '', 'g') AS no_tags,
        trim(regexp_replace(no_tags, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS clean_text
    FROM cues
)
