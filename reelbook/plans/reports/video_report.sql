-- uses: route_urls, project_report
SELECT request_id, project_report.* EXCLUDE (collection_key)
FROM route_urls JOIN project_report USING (source_type, collection_key)
