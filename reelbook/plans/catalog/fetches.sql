-- The landed fetches without repeated rows.
SELECT DISTINCT * FROM video_fetches
