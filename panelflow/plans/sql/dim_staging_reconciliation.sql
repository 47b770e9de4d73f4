-- Keys validly staged but missing from the dimension, and the reverse.
WITH s AS (SELECT DISTINCT comic_num::BIGINT AS k FROM comic_staging WHERE http_status = 200 AND comic_num IS NOT NULL),
d AS (SELECT DISTINCT comic_num::BIGINT AS k FROM comic_dim WHERE comic_num IS NOT NULL)
SELECT k AS comic_num, 'staging_only' AS side FROM s WHERE k NOT IN (SELECT k FROM d)
UNION ALL SELECT k, 'dim_only' FROM d WHERE k NOT IN (SELECT k FROM s)
