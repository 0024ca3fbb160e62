-- uses: split_urls, classify_url
SELECT
    request_id,
    url_class AS source_type,
    CASE url_class
        WHEN 'Playlist' THEN ([p.value FOR p IN parameters IF p.name = 'list'])[1]
        ELSE nullif(regexp_extract(path, '/((channel/|c/|user/|@)[^/]+)', 1), '')
    END AS collection_key
FROM split_urls JOIN classify_url USING (request_id)
WHERE url_class IN ('Playlist', 'Channel')
