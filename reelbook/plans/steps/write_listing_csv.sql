-- uses: add_row_index, project_listing
SELECT
    source_type,
    collection_key,
    row_index,
    nullif(Title, '') AS Title,
    URL,
    Duration,
    nullif(Author, '') AS Author
FROM add_row_index JOIN project_listing USING (video_id)
