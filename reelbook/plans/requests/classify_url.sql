-- uses: split_urls, is_site_url
SELECT
    request_id,
    on_site,
    CASE
        WHEN on_site IS NULL THEN NULL
        WHEN NOT on_site THEN 'Không phải URL VideoSite'
        WHEN list_contains([p.name FOR p IN parameters], 'list') OR contains(path, '/playlist')
            THEN 'Playlist'
        WHEN regexp_matches(path, '/channel/|/c/|/user/|/@') THEN 'Channel'
        ELSE 'Video thông thường hoặc không xác định'
    END AS url_class
FROM split_urls JOIN is_site_url USING (request_id)
