SELECT
    video_id,
    length_s,
    CASE
        WHEN length_s NOT BETWEEN 0 AND 3599
            THEN format('{}h {}m {}s', (length_s::HUGEINT - rest) // 3600, rest // 60, rest % 60)
        WHEN length_s >= 60 THEN format('{}m {}s', rest // 60, rest % 60)
        ELSE format('{}s', rest)
    END AS Duration
FROM (SELECT *, (length_s % 3600 + 3600) % 3600 AS rest FROM videos)
