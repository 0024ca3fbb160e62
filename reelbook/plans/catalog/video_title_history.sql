-- uses: fetches
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, fetch_id) AS n,
        n - row_number() OVER (PARTITION BY video_id, title ORDER BY fetched_at, fetch_id) AS run
    FROM fetches
    WHERE fetch_error IS NULL AND title IS NOT NULL
)
SELECT
    video_id,
    row_number() OVER video AS version,
    title,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER video AS valid_to,
    count(*) AS n_fetches
FROM numbered
GROUP BY video_id, title, run
WINDOW video AS (PARTITION BY video_id ORDER BY min(n))
