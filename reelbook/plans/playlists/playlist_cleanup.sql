-- uses: lookup_video
WITH judged AS (
    SELECT
        collection_key,
        item_no,
        video_id,
        CASE
            WHEN watch_url IS NULL THEN 'missing'
            WHEN fetch_error IS NOT NULL THEN 'unreadable'
            WHEN item_no > min(item_no) OVER (PARTITION BY collection_key, video_id) THEN 'repeat'
            ELSE 'keep'
        END AS verdict
    FROM lookup_video
    WHERE source_type = 'Playlist'
)
SELECT *, CASE WHEN verdict = 'keep' THEN row_number() OVER alike - 1 END AS new_index
FROM judged
WINDOW alike AS (PARTITION BY collection_key, verdict ORDER BY item_no)
