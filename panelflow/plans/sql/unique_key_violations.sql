-- Repeated non-NULL keys of the dimension and the three facts.
SELECT 'comic_dim' AS table_name, comic_num::BIGINT AS key_value, count(*)::BIGINT AS occurrences FROM comic_dim WHERE comic_num IS NOT NULL GROUP BY comic_num HAVING count(*) > 1
UNION ALL SELECT 'comic_cost', comic_num, count(*) FROM comic_cost WHERE comic_num IS NOT NULL GROUP BY comic_num HAVING count(*) > 1
UNION ALL SELECT 'comic_views', comic_num, count(*) FROM comic_views WHERE comic_num IS NOT NULL GROUP BY comic_num HAVING count(*) > 1
UNION ALL SELECT 'comic_reviews', comic_num, count(*) FROM comic_reviews WHERE comic_num IS NOT NULL GROUP BY comic_num HAVING count(*) > 1
