-- Fact rows whose non-NULL key is missing from the dimension.
SELECT 'comic_cost' AS table_name, comic_num::BIGINT AS comic_num FROM comic_cost WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM comic_dim WHERE comic_num IS NOT NULL)
UNION ALL SELECT 'comic_views', comic_num FROM comic_views WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM comic_dim WHERE comic_num IS NOT NULL)
UNION ALL SELECT 'comic_reviews', comic_num FROM comic_reviews WHERE comic_num IS NOT NULL AND comic_num NOT IN (SELECT comic_num FROM comic_dim WHERE comic_num IS NOT NULL)
