-- uses: project_report, collection_sync, video_catalog_upsert, possible_transcripts
WITH current_report AS (
    SELECT
        source_type,
        collection_key,
        item_no,
        title AS Title,
        watch_url AS URL,
        (length_s % 3600 + 3600) % 3600 AS rest,
        CASE
            WHEN length_s NOT BETWEEN 0 AND 3599
                THEN format('{}h {}m {}s', (length_s::INT128 - rest) // 3600, rest // 60, rest % 60)
            WHEN length_s >= 60 THEN format('{}m {}s', rest // 60, rest % 60)
            ELSE format('{}s', rest)
        END AS Duration,
        author AS Author,
        replace(format('{:,}', view_count), ',', '.') AS Views,
        Summary
    FROM collection_sync
    JOIN video_catalog_upsert USING (video_id)
    JOIN possible_transcripts USING (video_id)
    WHERE fetch_error IS NULL AND length_s IS NOT NULL AND view_count IS NOT NULL
),
earlier AS (
    SELECT *, struct_pack(Title, URL, Duration, Author, Views, Summary) AS was
    FROM project_report
),
later AS (
    SELECT *, struct_pack(Title, URL, Duration, Author, Views, Summary) AS became
    FROM current_report
)
SELECT
    Source_Type,
    collection_key,
    item_no,
    CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN became IS NULL THEN 'deleted'
        WHEN was IS DISTINCT FROM became THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    unnest(coalesce(became, was))
FROM earlier FULL JOIN later USING (Source_Type, collection_key, item_no)
