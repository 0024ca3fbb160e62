-- uses: transcript_terms
WITH weights AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY term) AS n_videos,
        n_uses * ln((SELECT count(DISTINCT video_id) FROM transcript_terms) / n_videos) AS score
    FROM transcript_terms
)
SELECT
    video_id,
    term,
    row_number() OVER (PARTITION BY video_id ORDER BY score DESC, term)::INTEGER AS place,
    n_uses,
    n_videos,
    score
FROM weights
QUALIFY place <= 5
