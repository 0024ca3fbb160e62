-- uses: read_seeds, route_urls, lookup_video, possible_transcripts
SELECT
    request_id,
    item_no,
    if(reason IS NULL, 'summary', 'metadata') AS stage,
    coalesce(watch_url, 'unknown') AS url,
    coalesce(reason, outcome) AS reason,
    if(lookup_video.reason IS NULL, caption_error, fetch_error) AS message
FROM route_urls
JOIN lookup_video USING (source_type, collection_key)
LEFT JOIN possible_transcripts USING (video_id)
WHERE lookup_video.reason IS NOT NULL OR Summary IS NULL
UNION ALL
SELECT request_id, NULL, 'collection', url, if(collection_key IS NULL, 'no_key', 'not_found'), NULL
FROM route_urls
JOIN read_seeds USING (request_id)
ANTI JOIN collection_items USING (source_type, collection_key)
