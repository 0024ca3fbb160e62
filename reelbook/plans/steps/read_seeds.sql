SELECT DISTINCT request_id, url FROM url_requests
