-- uses: route_urls, usable_crawls
WITH crawled AS (
    SELECT source_type, collection_key, max(crawled_at) AS last_crawled_at
    FROM usable_crawls
    GROUP BY ALL
),
stale AS (
    SELECT
        source_type,
        collection_key,
        last_crawled_at,
        count(DISTINCT request_id) AS n_waiting,
        min(requested_at) AS waiting_since
    FROM route_urls
    JOIN url_requests USING (request_id)
    LEFT JOIN crawled USING (source_type, collection_key)
    WHERE collection_key IS NOT NULL AND coalesce(requested_at > last_crawled_at, true)
    GROUP BY ALL
)
SELECT *, row_number() OVER queue AS priority
FROM stale
WINDOW queue AS (ORDER BY n_waiting DESC, waiting_since, source_type, collection_key)
