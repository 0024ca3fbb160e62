-- uses: read_seeds
SELECT *, contains(url, 'videosite.example') OR contains(url, 'vid.example') AS on_site
FROM read_seeds
