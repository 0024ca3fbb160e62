-- uses: entries, drop_failed
SELECT
    entries.*,
    row_number() OVER (PARTITION BY source_type, collection_key ORDER BY item_no) - 1 AS row_index
FROM entries JOIN drop_failed USING (video_id)
