-- uses: drop_failed
SELECT video_id, title AS Title, watch_url AS URL, length_s AS Duration, author AS Author
FROM drop_failed
