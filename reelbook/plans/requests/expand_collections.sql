-- uses: route_urls, entries
SELECT request_id, item_no, source_type, collection_key, video_id
FROM route_urls JOIN entries USING (source_type, collection_key)
