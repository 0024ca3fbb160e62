-- The visible entries of every complete crawl.
-- uses: usable_crawls
SELECT *
FROM (
    SELECT
        source_type,
        collection_key,
        generate_subscripts(video_ids, 1) - 1 AS item_no,
        unnest(video_ids) AS video_id,
        crawl_id
    FROM usable_crawls
)
WHERE video_id IS NOT NULL
