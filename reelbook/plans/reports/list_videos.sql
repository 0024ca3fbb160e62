-- uses: route_urls, add_row_index, project_listing
SELECT request_id, item_no, row_index, Title, URL, Duration, Author
FROM route_urls
JOIN add_row_index USING (source_type, collection_key)
JOIN project_listing USING (video_id)
