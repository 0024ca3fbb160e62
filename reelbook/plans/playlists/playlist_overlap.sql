WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY collection_key) AS n
    FROM (
        SELECT DISTINCT collection_key, video_id
        FROM collection_items
        WHERE source_type = 'Playlist'
    )
)
SELECT
    a.collection_key AS key_a,
    b.collection_key AS key_b,
    a.n AS n_a,
    b.n AS n_b,
    count(*) AS n_shared,
    n_shared / (n_a + n_b - n_shared) AS jaccard
FROM members AS a JOIN members AS b USING (video_id)
WHERE key_a < key_b
GROUP BY key_a, key_b, n_a, n_b
HAVING n_shared >= 3 AND jaccard >= 0.5
