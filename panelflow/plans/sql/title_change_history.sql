-- Consecutive versions of a comic, over staging history and the staged landing zone, whose titles differ.
WITH staged AS ({stage_landing}),
v AS (
  SELECT comic_num, ingestion_time, 0 AS src, processed_time, title, safe_title, image_url, alt_text,
         raw_transcript, external_link, news_section
  FROM comic_staging WHERE http_status = 200 AND comic_num IS NOT NULL
  UNION
  SELECT comic_num, ingestion_time, 1 AS src, processed_time, title, safe_title, image_url, alt_text,
         raw_transcript, external_link, news_section
  FROM staged WHERE http_status = 200 AND comic_num IS NOT NULL),
o AS (
  SELECT *, lag(title) OVER w AS old_title, row_number() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY comic_num ORDER BY ingestion_time, src, processed_time, title NULLS FIRST,
               safe_title NULLS FIRST, image_url NULLS FIRST, alt_text NULLS FIRST, raw_transcript NULLS FIRST,
               external_link NULLS FIRST, news_section NULLS FIRST))
SELECT comic_num, ingestion_time AS changed_at, old_title, title AS new_title
FROM o WHERE n > 1 AND old_title IS DISTINCT FROM title
