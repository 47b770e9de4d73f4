-- Every landing-zone row (newest file of each batch, plus legacy rows) as a typed staging row.
WITH cur AS (
  SELECT l.* FROM comic_landing l
  JOIN (SELECT batch, max(landed_at) AS m FROM comic_landing GROUP BY batch) b
    ON l.batch = b.batch AND l.landed_at = b.m),
js AS (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM cur),
txt AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM js)
SELECT
       CASE WHEN ok AND json_type(j, '$.num') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.num')::VARCHAR AS INTEGER)
            WHEN ok AND json_type(j, '$.num') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.num'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.num') AS INTEGER) END AS comic_num,
       CASE WHEN ok THEN CASE json_type(j, '$.title') WHEN 'VARCHAR' THEN json_extract_string(j, '$.title')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.title')::VARCHAR END END AS title,
       CASE WHEN ok THEN CASE json_type(j, '$.safe_title') WHEN 'VARCHAR' THEN json_extract_string(j, '$.safe_title')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.safe_title')::VARCHAR END END AS safe_title,
       CASE WHEN ok THEN CASE json_type(j, '$.img') WHEN 'VARCHAR' THEN json_extract_string(j, '$.img')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.img')::VARCHAR END END AS image_url,
       CASE WHEN ok THEN CASE json_type(j, '$.alt') WHEN 'VARCHAR' THEN json_extract_string(j, '$.alt')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.alt')::VARCHAR END END AS alt_text,
       CASE WHEN ok THEN CASE json_type(j, '$.transcript') WHEN 'VARCHAR' THEN json_extract_string(j, '$.transcript')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.transcript')::VARCHAR END END AS raw_transcript,
       CASE WHEN ok THEN CASE json_type(j, '$.link') WHEN 'VARCHAR' THEN json_extract_string(j, '$.link')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.link')::VARCHAR END END AS external_link,
       CASE WHEN ok THEN CASE json_type(j, '$.news') WHEN 'VARCHAR' THEN json_extract_string(j, '$.news')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.news')::VARCHAR END END AS news_section,
       CASE WHEN ok AND json_type(j, '$.year') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.year')::VARCHAR AS INTEGER)
            WHEN ok AND json_type(j, '$.year') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.year'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.year') AS INTEGER) END AS release_year,
       CASE WHEN ok AND json_type(j, '$.month') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.month')::VARCHAR AS INTEGER)
            WHEN ok AND json_type(j, '$.month') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.month'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.month') AS INTEGER) END AS release_month,
       CASE WHEN ok AND json_type(j, '$.day') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.day')::VARCHAR AS INTEGER)
            WHEN ok AND json_type(j, '$.day') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.day'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.day') AS INTEGER) END AS release_day,
       timezone('UTC', ingestion_time) AS ingestion_time, http_status::INTEGER AS http_status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_time
FROM txt
UNION ALL
SELECT
       CASE WHEN raw_json.num BETWEEN -2147483648 AND 2147483647 THEN raw_json.num::INTEGER END AS comic_num,
       raw_json.title AS title,
       raw_json.safe_title AS safe_title,
       raw_json.img AS image_url,
       raw_json.alt AS alt_text,
       raw_json.transcript AS raw_transcript,
       raw_json.link AS external_link,
       raw_json.news AS news_section,
       CASE WHEN regexp_full_match(raw_json.year, '[0-9]+') THEN TRY_CAST(raw_json.year AS INTEGER) END AS release_year,
       CASE WHEN regexp_full_match(raw_json.month, '[0-9]+') THEN TRY_CAST(raw_json.month AS INTEGER) END AS release_month,
       CASE WHEN regexp_full_match(raw_json.day, '[0-9]+') THEN TRY_CAST(raw_json.day AS INTEGER) END AS release_day,
       timezone('UTC', ingestion_time) AS ingestion_time, http_status::INTEGER AS http_status,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS processed_time
FROM comic_landing_legacy
