-- uses: playlist_overlap
WITH RECURSIVE links AS (
    SELECT unnest([key_a, key_b]) AS here, unnest([key_b, key_a]) AS there FROM playlist_overlap
),
reachable AS (
    SELECT collection_key, collection_key AS reached
    FROM collection_items
    WHERE source_type = 'Playlist'
    UNION
    SELECT collection_key, there FROM reachable JOIN links ON here = reached
)
SELECT
    collection_key,
    min(reached) AS family_key,
    count(*) OVER (PARTITION BY min(reached)) AS family_size
FROM reachable
GROUP BY collection_key
