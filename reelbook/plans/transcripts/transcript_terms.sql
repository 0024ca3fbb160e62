-- How often each transcript uses each term.
-- uses: resolve_transcript
SELECT video_id, outcome, lower(written) AS term, count(*) AS n_uses
FROM (
    SELECT video_id, outcome, unnest(regexp_extract_all(transcript, '[\pL\pM\p{Nd}]+')) AS written
    FROM resolve_transcript
)
GROUP BY ALL
