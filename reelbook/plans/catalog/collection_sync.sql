-- uses: entries, usable_crawls, crawled_entries
WITH latest AS (
    SELECT crawl_id
    FROM usable_crawls
    QUALIFY row_number() OVER (
        PARTITION BY source_type, collection_key ORDER BY crawled_at DESC, crawl_id DESC
    ) = 1
)
SELECT * FROM crawled_entries SEMI JOIN latest USING (crawl_id)
UNION ALL
SELECT *, NULL FROM entries ANTI JOIN usable_crawls USING (source_type, collection_key)
