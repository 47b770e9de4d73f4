-- The fifteen data tests with their failure counts.
WITH dk AS (SELECT DISTINCT comic_num FROM comic_dim WHERE comic_num IS NOT NULL),
t AS (
  SELECT 'comic_dim' AS table_name, 'comic_num' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT comic_num FROM comic_dim WHERE comic_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'comic_dim', 'comic_num', 'not_null', (SELECT count(*) FROM comic_dim WHERE comic_num IS NULL)
  UNION ALL SELECT 'comic_dim', 'safe_title', 'not_null', (SELECT count(*) FROM comic_dim WHERE safe_title IS NULL)
  UNION ALL SELECT 'comic_cost', 'comic_num', 'unique', (SELECT count(*) FROM (SELECT comic_num FROM comic_cost WHERE comic_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'comic_cost', 'comic_num', 'not_null', (SELECT count(*) FROM comic_cost WHERE comic_num IS NULL)
  UNION ALL SELECT 'comic_cost', 'comic_num', 'relationships', (SELECT count(*) FROM comic_cost WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM dk))
  UNION ALL SELECT 'comic_views', 'comic_num', 'unique', (SELECT count(*) FROM (SELECT comic_num FROM comic_views WHERE comic_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'comic_views', 'comic_num', 'not_null', (SELECT count(*) FROM comic_views WHERE comic_num IS NULL)
  UNION ALL SELECT 'comic_views', 'comic_num', 'relationships', (SELECT count(*) FROM comic_views WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM dk))
  UNION ALL SELECT 'comic_views', 'total_view', 'not_null', (SELECT count(*) FROM comic_views WHERE total_view IS NULL)
  UNION ALL SELECT 'comic_reviews', 'comic_num', 'unique', (SELECT count(*) FROM (SELECT comic_num FROM comic_reviews WHERE comic_num IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'comic_reviews', 'comic_num', 'not_null', (SELECT count(*) FROM comic_reviews WHERE comic_num IS NULL)
  UNION ALL SELECT 'comic_reviews', 'comic_num', 'relationships', (SELECT count(*) FROM comic_reviews WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM dk))
  UNION ALL SELECT 'comic_reviews', 'total_rating', 'not_null', (SELECT count(*) FROM comic_reviews WHERE total_rating IS NULL)
  UNION ALL SELECT 'comic_reviews', 'total_rating', 'accepted_range', (SELECT count(*) FROM comic_reviews WHERE total_rating < 1.0 OR total_rating > 10.0))
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM t
