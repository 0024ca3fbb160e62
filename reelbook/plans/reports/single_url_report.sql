-- uses: project_report
SELECT * EXCLUDE (collection_key)
FROM project_report
WHERE Source_Type = 'Playlist' AND collection_key = 'PLq7Vn2xArchive0Tz'
