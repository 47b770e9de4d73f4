-- One row per comic from its latest valid staged version.
WITH v AS (
  SELECT *, CASE WHEN release_year BETWEEN 1 AND 9999 AND release_month BETWEEN 1 AND 12 AND release_day >= 1
                 THEN TRY_CAST(printf('%04d-%02d-%02d', release_year, release_month, release_day) AS DATE)
            END AS release_date
  FROM {staging} WHERE http_status = 200 AND comic_num IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY comic_num ORDER BY processed_time DESC, ingestion_time DESC,
      title DESC NULLS LAST, safe_title DESC NULLS LAST, image_url DESC NULLS LAST, alt_text DESC NULLS LAST,
      raw_transcript DESC NULLS LAST, external_link DESC NULLS LAST, news_section DESC NULLS LAST,
      release_date DESC NULLS LAST) AS rn
  FROM v)
SELECT comic_num, title, safe_title, image_url, alt_text, raw_transcript, external_link, news_section,
       release_date
FROM r WHERE rn = 1
