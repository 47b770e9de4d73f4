-- Per UTC day of run time: landed files, median and greatest delay, late and superseded files.
WITH f AS (
  SELECT batch, landed_at, max(ingestion_time) AS ingestion_time FROM comic_landing GROUP BY batch, landed_at),
g AS (
  SELECT f.*, (epoch_us(f.landed_at) - epoch_us(f.ingestion_time)) // 1000000 AS delay,
         EXISTS (SELECT 1 FROM f h WHERE h.ingestion_time > f.ingestion_time AND h.landed_at < f.landed_at) AS late,
         EXISTS (SELECT 1 FROM f h WHERE h.batch = f.batch AND h.landed_at > f.landed_at) AS superseded
  FROM f)
SELECT CAST(timezone('UTC', ingestion_time) AS DATE) AS day, count(*)::BIGINT AS files,
       median(delay)::DOUBLE AS median_delay_seconds, max(delay)::BIGINT AS max_delay_seconds,
       (count(*) FILTER (WHERE late))::BIGINT AS late_files,
       (count(*) FILTER (WHERE superseded))::BIGINT AS superseded_files
FROM g GROUP BY 1
