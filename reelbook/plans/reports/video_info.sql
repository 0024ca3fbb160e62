-- uses: format_duration, format_views
SELECT video_id, title AS Title, watch_url AS URL, Duration, author AS Author, Views
FROM videos JOIN format_duration USING (video_id) JOIN format_views USING (video_id)
WHERE fetch_error IS NULL AND Duration IS NOT NULL AND Views IS NOT NULL
