WITH RECURSIVE walks AS (
    SELECT alias_key, target_key AS reached, [alias_key] AS passed FROM channel_aliases
    UNION ALL
    SELECT walks.alias_key, target_key, list_append(passed, reached)
    FROM walks JOIN channel_aliases ON channel_aliases.alias_key = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT alias_key, reached AS final_key, len(passed) AS hops
    FROM walks
    WHERE reached NOT IN (SELECT alias_key FROM channel_aliases)
)
SELECT
    alias_key,
    final_key,
    hops,
    CASE
        WHEN final_key IS NULL THEN 'loop'
        WHEN final_key IN (
            SELECT collection_key FROM collection_items WHERE source_type = 'Channel'
        ) THEN 'resolved'
        ELSE 'dead_end'
    END AS status
FROM channel_aliases LEFT JOIN ends USING (alias_key)
