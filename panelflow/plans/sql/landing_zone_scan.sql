-- Both landing forms as one table of request rows, with the current-file flag.
WITH b AS (SELECT batch, max(landed_at) AS m FROM comic_landing GROUP BY batch)
SELECT l.request_id, l.raw_json, l.http_status, l.ingestion_time, l.batch, l.landed_at, l.landed_at = b.m AS current
FROM comic_landing l JOIN b USING (batch)
UNION ALL
SELECT NULL::BIGINT, CASE WHEN raw_json IS NULL OR (raw_json.month IS NULL AND raw_json.num IS NULL
         AND raw_json.link IS NULL AND raw_json.year IS NULL AND raw_json.news IS NULL
         AND raw_json.safe_title IS NULL AND raw_json.transcript IS NULL AND raw_json.alt IS NULL
         AND raw_json.img IS NULL AND raw_json.title IS NULL AND raw_json.day IS NULL) THEN '{}'
       ELSE to_json(raw_json)::VARCHAR END,
       http_status, ingestion_time,
       regexp_replace(regexp_replace(source_file, '^comics_', ''), '\.parquet$', ''), NULL::TIMESTAMPTZ, true
FROM comic_landing_legacy
