-- Dimension rows whose insert-only columns differ from the comic's latest version.
WITH staged AS ({stage_landing}),
u AS (SELECT *, 0 AS src FROM comic_staging UNION ALL SELECT *, 1 AS src FROM staged),
v AS (SELECT *, CASE WHEN release_year BETWEEN 1 AND 9999 AND release_month BETWEEN 1 AND 12 AND release_day >= 1
                     THEN TRY_CAST(printf('%04d-%02d-%02d', release_year, release_month, release_day) AS DATE)
                END AS release_date
      FROM u WHERE http_status = 200 AND comic_num IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY comic_num ORDER BY src DESC, processed_time DESC, ingestion_time DESC,
        title DESC NULLS LAST, safe_title DESC NULLS LAST, image_url DESC NULLS LAST, alt_text DESC NULLS LAST,
        raw_transcript DESC NULLS LAST, external_link DESC NULLS LAST, news_section DESC NULLS LAST,
        release_date DESC NULLS LAST) AS rn FROM v),
l AS (SELECT * FROM r WHERE rn = 1),
p AS (
  SELECT d.comic_num, 'raw_transcript' AS column_name, d.raw_transcript AS dim_value, l.raw_transcript AS latest_value
  FROM comic_dim d JOIN l ON d.comic_num = l.comic_num
  UNION ALL SELECT d.comic_num, 'external_link', d.external_link, l.external_link
  FROM comic_dim d JOIN l ON d.comic_num = l.comic_num
  UNION ALL SELECT d.comic_num, 'news_section', d.news_section, l.news_section
  FROM comic_dim d JOIN l ON d.comic_num = l.comic_num
  UNION ALL SELECT d.comic_num, 'release_date', CAST(d.release_date AS VARCHAR), CAST(l.release_date AS VARCHAR)
  FROM comic_dim d JOIN l ON d.comic_num = l.comic_num)
SELECT comic_num::BIGINT AS comic_num, column_name, dim_value, latest_value FROM p
WHERE dim_value IS DISTINCT FROM latest_value
