-- uses: usable_crawls
WITH stored AS (
    SELECT source_type, collection_key, list(video_id) AS stored_ids
    FROM collection_items
    GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(lag(video_ids) OVER collection, stored_ids, []) AS earlier_ids
    FROM usable_crawls LEFT JOIN stored USING (source_type, collection_key)
    WINDOW collection AS (PARTITION BY source_type, collection_key ORDER BY crawled_at, crawl_id)
)
SELECT
    crawl_id,
    video_id,
    source_type,
    collection_key,
    crawled_at,
    if(list_contains(video_ids, video_id), 'added', 'removed') AS change
FROM (SELECT *, unnest(list_distinct(video_ids || earlier_ids)) AS video_id FROM compared)
WHERE list_contains(video_ids, video_id) <> list_contains(earlier_ids, video_id)
