SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS payload
FROM (SELECT DISTINCT * FROM landed_files WHERE NOT starts_with(feed, 'csv_'))
