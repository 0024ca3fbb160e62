-- uses: route_urls, resolve_channel_aliases, add_row_index, project_listing
SELECT request_id, item_no, final_key, row_index, Title, URL, Duration, Author
FROM route_urls AS routed
ANTI JOIN collection_items USING (source_type, collection_key)
JOIN resolve_channel_aliases ON alias_key = routed.collection_key
JOIN add_row_index AS listed ON listed.collection_key = final_key
JOIN project_listing USING (video_id)
WHERE routed.source_type = 'Channel' AND listed.source_type = 'Channel'
