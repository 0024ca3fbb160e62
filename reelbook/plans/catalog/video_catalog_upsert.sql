SELECT
    * EXCLUDE (landed_at),
    CASE
        WHEN fetch_id IS NULL THEN 'kept'
        WHEN video_id IN (SELECT video_id FROM videos) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (FROM videos UNION ALL BY NAME FROM video_fetches)
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
) = 1
