-- uses: project_report
SELECT * FROM project_report ORDER BY Source_Type, collection_key, item_no LIMIT 20
