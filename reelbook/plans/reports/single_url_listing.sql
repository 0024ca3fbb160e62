-- uses: add_row_index, project_listing
SELECT row_index, Title, URL, Duration, Author
FROM add_row_index JOIN project_listing USING (video_id)
WHERE source_type = 'Channel' AND collection_key = '@velomirwire'
