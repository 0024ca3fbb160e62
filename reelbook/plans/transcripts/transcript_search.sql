-- uses: transcript_terms, summarize_videos
WITH documents AS (
    SELECT
        video_id,
        sum(n_uses) / avg(sum(n_uses)) OVER () AS relative_length,
        count(*) OVER () AS n
    FROM transcript_terms
    GROUP BY video_id
),
matches AS (
    SELECT video_id, n_uses AS f, count(*) OVER (PARTITION BY term) AS d
    FROM transcript_terms
    WHERE term IN ('belora', 'mirado', 'kenuva')
),
scores AS (
    SELECT
        video_id,
        sum(
            ln(1 + (n - d + 0.5) / (d + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
        ) AS score
    FROM matches JOIN documents USING (video_id)
    GROUP BY ALL
)
SELECT
    video_id,
    row_number() OVER (ORDER BY round(score, 10) DESC, video_id)::INTEGER AS place,
    score,
    title AS Title,
    Summary
FROM scores JOIN videos USING (video_id) JOIN summarize_videos USING (video_id)
QUALIFY place <= 100
