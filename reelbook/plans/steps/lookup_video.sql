-- uses: entries
SELECT
    *,
    CASE
        WHEN watch_url IS NULL THEN 'not_found'
        WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
        WHEN length_s IS NULL THEN 'no_length'
        WHEN view_count IS NULL THEN 'no_views'
    END AS reason
FROM entries LEFT JOIN videos USING (video_id)
