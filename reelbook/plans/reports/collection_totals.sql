-- uses: lookup_video
WITH totals AS (
    SELECT
        source_type,
        collection_key,
        count(*) AS n_entries,
        count(DISTINCT video_id) AS n_videos,
        count(*) FILTER (reason IS NULL) AS n_reported,
        coalesce(sum(length_s) FILTER (reason IS NULL), 0)::BIGINT AS seconds,
        coalesce(sum(view_count) FILTER (reason IS NULL), 0)::BIGINT AS total_views
    FROM lookup_video
    GROUP BY ALL
)
SELECT
    * EXCLUDE (rest) RENAME (seconds AS total_length_s),
    CASE
        WHEN seconds NOT BETWEEN 0 AND 3599
            THEN format('{}h {}m {}s', (seconds::HUGEINT - rest) // 3600, rest // 60, rest % 60)
        WHEN seconds >= 60 THEN format('{}m {}s', rest // 60, rest % 60)
        ELSE format('{}s', rest)
    END AS Duration,
    replace(format('{:,}', total_views), ',', '.') AS Views
FROM (SELECT *, (seconds % 3600 + 3600) % 3600 AS rest FROM totals)
