-- Rows breaking the seven not-null tests.
SELECT 'comic_dim' AS table_name, 'comic_num' AS column_name, comic_num::BIGINT AS comic_num FROM comic_dim WHERE comic_num IS NULL
UNION ALL SELECT 'comic_dim', 'safe_title', comic_num FROM comic_dim WHERE safe_title IS NULL
UNION ALL SELECT 'comic_cost', 'comic_num', comic_num FROM comic_cost WHERE comic_num IS NULL
UNION ALL SELECT 'comic_views', 'comic_num', comic_num FROM comic_views WHERE comic_num IS NULL
UNION ALL SELECT 'comic_reviews', 'comic_num', comic_num FROM comic_reviews WHERE comic_num IS NULL
UNION ALL SELECT 'comic_views', 'total_view', comic_num FROM comic_views WHERE total_view IS NULL
UNION ALL SELECT 'comic_reviews', 'total_rating', comic_num FROM comic_reviews WHERE total_rating IS NULL
