-- uses: split_urls, classify_url, summarize_videos
WITH links AS (
    SELECT
        request_id,
        ([p.value FOR p IN parameters IF p.name = 'v'])[1] AS written,
        CASE
            WHEN written IS NOT NULL THEN try(url_decode(replace(written, '+', ' ')))
            ELSE ([segment FOR segment IN string_split(path, '/') IF segment <> ''])[-1]
        END AS wanted
    FROM split_urls JOIN classify_url USING (request_id)
    WHERE url_class = 'Video thông thường hoặc không xác định'
)
SELECT
    request_id,
    video_id,
    CASE
        WHEN video_id IS NULL THEN 'not_found'
        WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
        ELSE 'ok'
    END AS status,
    CASE WHEN fetch_error IS NULL THEN title END AS Title,
    Summary
FROM links LEFT JOIN videos ON video_id = wanted LEFT JOIN summarize_videos USING (video_id)
