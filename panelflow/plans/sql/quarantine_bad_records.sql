-- Successful landing-zone responses that cannot be staged cleanly, with the first broken rule.
WITH cur AS (
  SELECT l.request_id, l.raw_json, l.http_status, l.batch FROM comic_landing l
  JOIN (SELECT batch, max(landed_at) AS m FROM comic_landing GROUP BY batch) b
    ON l.batch = b.batch AND l.landed_at = b.m
  UNION ALL
  SELECT NULL::BIGINT, CASE WHEN raw_json IS NULL OR (raw_json.month IS NULL AND raw_json.num IS NULL
           AND raw_json.link IS NULL AND raw_json.year IS NULL AND raw_json.news IS NULL
           AND raw_json.safe_title IS NULL AND raw_json.transcript IS NULL AND raw_json.alt IS NULL
           AND raw_json.img IS NULL AND raw_json.title IS NULL AND raw_json.day IS NULL) THEN '{}'
         ELSE to_json(raw_json)::VARCHAR END,
         http_status, regexp_replace(regexp_replace(source_file, '^comics_', ''), '\.parquet$', '')
  FROM comic_landing_legacy),
j AS (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM cur WHERE http_status = 200),
f AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj,
         json_type(j, '$.num') AS t_num, json_type(j, '$.year') AS t_year,
         json_type(j, '$.month') AS t_month, json_type(j, '$.day') AS t_day,
         json_type(j, '$.safe_title') AS t_title FROM j),
v AS (
  SELECT *,
    CASE WHEN t_num IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.num')::VARCHAR AS INTEGER)
         WHEN t_num = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.num'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.num') AS INTEGER) END AS i_num,
    CASE WHEN t_year IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.year')::VARCHAR AS INTEGER)
         WHEN t_year = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.year'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.year') AS INTEGER) END AS i_year,
    CASE WHEN t_month IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.month')::VARCHAR AS INTEGER)
         WHEN t_month = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.month'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.month') AS INTEGER) END AS i_month,
    CASE WHEN t_day IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.day')::VARCHAR AS INTEGER)
         WHEN t_day = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.day'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.day') AS INTEGER) END AS i_day
  FROM f),
r AS (
  SELECT batch, request_id, http_status, raw_json,
    CASE WHEN NOT obj THEN 'invalid_json'
         WHEN t_num IS NULL OR t_num = 'NULL' THEN 'missing_num'
         WHEN (t_num NOT IN ('NULL') AND i_num IS NULL)
              OR (t_year IS NOT NULL AND t_year <> 'NULL' AND i_year IS NULL)
              OR (t_month IS NOT NULL AND t_month <> 'NULL' AND i_month IS NULL)
              OR (t_day IS NOT NULL AND t_day <> 'NULL' AND i_day IS NULL) THEN 'bad_integer'
         WHEN i_year IS NOT NULL AND i_month IS NOT NULL AND i_day IS NOT NULL
              AND (i_year NOT BETWEEN 1 AND 9999 OR i_month NOT BETWEEN 1 AND 12 OR i_day < 1
                   OR TRY_CAST(printf('%04d-%02d-%02d', i_year, i_month, i_day) AS DATE) IS NULL) THEN 'bad_date'
         WHEN t_title IS NULL OR t_title = 'NULL' THEN 'missing_safe_title' END AS reason
  FROM v)
SELECT batch, request_id, http_status, reason, raw_json FROM r WHERE reason IS NOT NULL
