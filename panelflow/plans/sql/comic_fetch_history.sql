-- Per requested id: attempts, outcomes, distinct successful bodies, first/last seen, batches.
SELECT request_id,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE http_status = 200)::BIGINT AS successes,
       count(*) FILTER (WHERE http_status <> 200)::BIGINT AS failures,
       count(DISTINCT raw_json) FILTER (WHERE http_status = 200)::BIGINT AS versions,
       min(ingestion_time) AS first_seen,
       max(ingestion_time) AS last_seen,
       count(DISTINCT batch)::BIGINT AS batches
FROM comic_landing
GROUP BY request_id
