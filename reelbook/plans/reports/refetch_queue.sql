-- uses: expand_collections, video_catalog_upsert
SELECT *, row_number() OVER (ORDER BY n_requests DESC, video_id) AS priority
FROM (
    SELECT
        video_id,
        CASE
            WHEN watch_url IS NULL THEN 'not_found'
            WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
            WHEN length_s IS NULL THEN 'no_length'
            WHEN view_count IS NULL THEN 'no_views'
        END AS reason,
        count(DISTINCT request_id) AS n_requests,
        fetched_at AS last_fetched_at
    FROM expand_collections LEFT JOIN video_catalog_upsert USING (video_id)
    GROUP BY ALL
)
WHERE reason IS NOT NULL
