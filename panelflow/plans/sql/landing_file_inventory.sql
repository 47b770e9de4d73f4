-- One row per landed file of both forms: size, failures, id range, supersession, lateness, delay.
WITH f AS (
  SELECT batch, landed_at, max(ingestion_time) AS ingestion_time, count(*) AS rows,
         count(*) FILTER (WHERE http_status <> 200) AS failed, min(request_id) AS min_id,
         max(request_id) AS max_id
  FROM comic_landing GROUP BY batch, landed_at)
SELECT f.batch, f.landed_at, f.ingestion_time, f.rows::BIGINT AS rows, f.failed::BIGINT AS failed,
       f.min_id::BIGINT AS min_id, f.max_id::BIGINT AS max_id,
       EXISTS (SELECT 1 FROM f g WHERE g.batch = f.batch AND g.landed_at > f.landed_at) AS superseded,
       EXISTS (SELECT 1 FROM f g WHERE g.ingestion_time > f.ingestion_time AND g.landed_at < f.landed_at) AS late,
       (epoch(f.landed_at)::BIGINT - epoch(f.ingestion_time)::BIGINT)::BIGINT AS delay_seconds
FROM f
UNION ALL
SELECT regexp_replace(regexp_replace(source_file, '^comics_', ''), '\.parquet$', ''),
       NULL::TIMESTAMPTZ, max(ingestion_time), count(*)::BIGINT,
       (count(*) FILTER (WHERE http_status <> 200))::BIGINT,
       min(raw_json.num)::BIGINT, max(raw_json.num)::BIGINT, false, false, NULL::BIGINT
FROM comic_landing_legacy GROUP BY source_file
