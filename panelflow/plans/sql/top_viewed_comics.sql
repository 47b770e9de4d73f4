-- The ten comics with the most views.
WITH t AS (SELECT comic_num, max(safe_title) AS safe_title FROM comic_dim GROUP BY comic_num),
v AS (SELECT comic_num, max(total_view) AS total_view FROM comic_views WHERE total_view IS NOT NULL GROUP BY comic_num),
c AS (SELECT t.comic_num, t.safe_title, v.total_view FROM t JOIN v USING (comic_num))
SELECT (row_number() OVER (ORDER BY total_view DESC, comic_num))::INTEGER AS rank, comic_num::BIGINT AS comic_num,
       safe_title, total_view
FROM c ORDER BY total_view DESC, comic_num LIMIT 10
