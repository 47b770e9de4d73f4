-- comic_dim with the landing winners upserted: four columns updated, new keys inserted.
WITH staged AS ({stage_landing}),
w AS ({dimension_from_staging_over_staged})
SELECT t.comic_num,
       CASE WHEN w.comic_num IS NOT NULL THEN w.title ELSE t.title END AS title,
       CASE WHEN w.comic_num IS NOT NULL THEN w.safe_title ELSE t.safe_title END AS safe_title,
       CASE WHEN w.comic_num IS NOT NULL THEN w.image_url ELSE t.image_url END AS image_url,
       CASE WHEN w.comic_num IS NOT NULL THEN w.alt_text ELSE t.alt_text END AS alt_text,
       t.raw_transcript, t.external_link, t.news_section, t.release_date
FROM comic_dim t LEFT JOIN w ON t.comic_num = w.comic_num
UNION ALL
SELECT w.comic_num::BIGINT, w.title, w.safe_title, w.image_url, w.alt_text, w.raw_transcript, w.external_link,
       w.news_section, w.release_date
FROM w WHERE w.comic_num NOT IN (SELECT comic_num FROM comic_dim)
