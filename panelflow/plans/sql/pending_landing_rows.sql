-- Landing-zone rows past the staging time mark; legacy bodies as JSON text.
WITH cur AS (
  SELECT l.* FROM comic_landing l
  JOIN (SELECT batch, max(landed_at) AS m FROM comic_landing GROUP BY batch) b
    ON l.batch = b.batch AND l.landed_at = b.m),
m AS (SELECT max(ingestion_time) AS mark FROM comic_staging)
SELECT request_id, raw_json, http_status, ingestion_time, batch, landed_at
FROM cur, m WHERE m.mark IS NULL OR timezone('UTC', ingestion_time) > m.mark
UNION ALL
SELECT NULL::BIGINT, CASE WHEN raw_json IS NULL OR (raw_json.month IS NULL AND raw_json.num IS NULL
         AND raw_json.link IS NULL AND raw_json.year IS NULL AND raw_json.news IS NULL
         AND raw_json.safe_title IS NULL AND raw_json.transcript IS NULL AND raw_json.alt IS NULL
         AND raw_json.img IS NULL AND raw_json.title IS NULL AND raw_json.day IS NULL) THEN '{}'
       ELSE to_json(raw_json)::VARCHAR END,
       http_status, ingestion_time,
       regexp_replace(regexp_replace(source_file, '^comics_', ''), '\.parquet$', ''), NULL::TIMESTAMPTZ
FROM comic_landing_legacy, m WHERE m.mark IS NULL OR timezone('UTC', ingestion_time) > m.mark
