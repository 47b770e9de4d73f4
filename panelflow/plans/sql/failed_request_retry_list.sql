-- Ids whose every landed request failed (no status 200 with a JSON object body).
WITH j AS (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM comic_landing),
t AS (SELECT *, (http_status = 200 AND coalesce(json_type(j) = 'OBJECT', false)) AS ok FROM j)
SELECT request_id,
       count(*)::BIGINT AS attempts,
       arg_max(http_status, (ingestion_time, landed_at, http_status)) AS last_status,
       max(ingestion_time) AS last_attempt
FROM t GROUP BY request_id HAVING NOT bool_or(ok)
