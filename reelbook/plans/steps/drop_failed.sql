SELECT * EXCLUDE (fetch_error) FROM videos WHERE fetch_error IS NULL
