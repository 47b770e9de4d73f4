-- One scheduled run: stage rows past the mark, merge winners into comic_dim, add facts for new keys, join the mart.
WITH staged AS ({stage_landing}),
m AS (SELECT max(ingestion_time) AS mark FROM comic_staging),
all_staging AS (
  SELECT * FROM comic_staging
  UNION ALL SELECT s.* FROM staged s, m WHERE m.mark IS NULL OR s.ingestion_time > m.mark),
w AS ({dimension_from_staging_over_all}),
dim AS (
  SELECT t.comic_num,
         CASE WHEN w.comic_num IS NOT NULL THEN w.title ELSE t.title END AS title,
         CASE WHEN w.comic_num IS NOT NULL THEN w.safe_title ELSE t.safe_title END AS safe_title,
         CASE WHEN w.comic_num IS NOT NULL THEN w.image_url ELSE t.image_url END AS image_url,
         CASE WHEN w.comic_num IS NOT NULL THEN w.alt_text ELSE t.alt_text END AS alt_text,
         t.raw_transcript, t.external_link, t.news_section, t.release_date
  FROM comic_dim t LEFT JOIN w ON t.comic_num = w.comic_num
  UNION ALL
  SELECT w.comic_num::BIGINT, w.title, w.safe_title, w.image_url, w.alt_text, w.raw_transcript,
         w.external_link, w.news_section, w.release_date
  FROM w WHERE w.comic_num NOT IN (SELECT comic_num FROM comic_dim)),
cost AS (
  SELECT comic_num, cost_euro FROM comic_cost
  UNION ALL
  SELECT comic_num, CAST(length(max(safe_title)) * 5.0 AS DECIMAL(13, 1)) FROM dim
  WHERE comic_num NOT IN (SELECT comic_num FROM comic_cost WHERE comic_num IS NOT NULL) GROUP BY comic_num),
views AS (
  SELECT comic_num, total_view FROM comic_views
  UNION ALL
  SELECT DISTINCT comic_num,
         round(('0x' || substr(md5('42:view:' || comic_num), 1, 8))::BIGINT / 4294967296.0 * 10000, 0)::DOUBLE
  FROM dim WHERE comic_num NOT IN (SELECT comic_num FROM comic_views WHERE comic_num IS NOT NULL)),
reviews AS (
  SELECT comic_num, total_rating FROM comic_reviews
  UNION ALL
  SELECT DISTINCT comic_num,
         round(1 + ('0x' || substr(md5('42:rating:' || comic_num), 1, 8))::BIGINT / 4294967296.0 * 9, 2)::DOUBLE
  FROM dim WHERE comic_num NOT IN (SELECT comic_num FROM comic_reviews WHERE comic_num IS NOT NULL))
SELECT d.comic_num, d.title, d.safe_title, d.image_url, d.alt_text, d.raw_transcript, d.external_link,
       d.news_section, d.release_date, c.cost_euro, v.total_view, r.total_rating
FROM dim d
LEFT JOIN cost c ON d.comic_num = c.comic_num
LEFT JOIN views v ON d.comic_num = v.comic_num
LEFT JOIN reviews r ON d.comic_num = r.comic_num
