-- uses: fetches
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (fetch_error IS NULL) OVER video AS n_good,
        lead(fetched_at) OVER video AS next_at
    FROM fetches
    WINDOW video AS (PARTITION BY video_id ORDER BY fetched_at, fetch_id)
)
SELECT
    video_id,
    row_number() OVER (PARTITION BY video_id ORDER BY n_good) AS outage_no,
    min(fetched_at) AS first_failed_at,
    max(fetched_at) AS last_failed_at,
    count(*) AS n_failures,
    last(fetch_error ORDER BY fetched_at, fetch_id) AS last_error,
    last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM numbered
WHERE fetch_error IS NOT NULL
GROUP BY video_id, n_good
