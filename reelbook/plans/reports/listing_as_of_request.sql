-- uses: route_urls, entries, usable_crawls, crawled_entries, fetches
WITH requests AS (
    SELECT request_id, requested_at, routed.source_type, routed.collection_key, crawl_id
    FROM route_urls AS routed
    JOIN url_requests USING (request_id)
    LEFT JOIN usable_crawls AS crawl
        ON crawl.source_type = routed.source_type
        AND crawl.collection_key = routed.collection_key
        AND crawled_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY crawled_at DESC, crawl_id DESC) = 1
),
listed AS (
    SELECT request_id, requested_at, crawl_id, item_no, video_id
    FROM requests JOIN crawled_entries USING (crawl_id)
    UNION ALL
    SELECT request_id, requested_at, crawl_id, item_no, video_id
    FROM requests JOIN entries USING (source_type, collection_key)
    WHERE crawl_id IS NULL
),
described AS (
    SELECT *
    FROM listed JOIN (FROM fetches UNION ALL BY NAME FROM videos) USING (video_id)
    WHERE fetch_id IS NULL OR fetched_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, item_no ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC
    ) = 1
)
SELECT
    request_id,
    item_no,
    title AS Title,
    watch_url AS URL,
    length_s AS Duration,
    author AS Author,
    crawl_id,
    fetch_id
FROM described
WHERE fetch_error IS NULL
