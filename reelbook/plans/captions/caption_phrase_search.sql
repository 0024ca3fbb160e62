-- uses: cleaned_cues
WITH said AS (
    SELECT *, lower(unnest(terms)) AS term, generate_subscripts(terms, 1) AS place
    FROM (SELECT *, regexp_extract_all(clean_text, '[\pL\pM\p{Nd}]+') AS terms FROM cleaned_cues)
)
SELECT
    video_id,
    lang_code,
    row_number() OVER track AS term_no,
    cue_no,
    start_ms,
    lead(end_ms, 2) OVER track AS end_ms
FROM said
WINDOW track AS (PARTITION BY video_id, lang_code ORDER BY cue_no, place)
QUALIFY term = 'belora'
    AND lead(term) OVER track = 'tamiku'
    AND lead(term, 2) OVER track = 'soverin'
