-- uses: read_seeds
SELECT *, if(url LIKE 'http://%' OR url LIKE 'https://%', url, 'https://' || url) AS normalized_url
FROM read_seeds
