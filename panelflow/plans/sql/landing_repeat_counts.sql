-- Landing rows equal in all six columns that occur more than once.
SELECT request_id, raw_json, http_status, ingestion_time, batch, landed_at, count(*)::BIGINT AS copies
FROM comic_landing
GROUP BY ALL HAVING count(*) > 1
