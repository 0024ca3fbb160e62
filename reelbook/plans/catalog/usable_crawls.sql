-- The complete crawls without repeated rows.
SELECT DISTINCT * FROM collection_crawls WHERE fetch_error IS NULL AND video_ids IS NOT NULL
