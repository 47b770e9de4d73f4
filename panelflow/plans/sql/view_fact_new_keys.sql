-- Seeded view draws for dimension keys without a view row.
SELECT DISTINCT comic_num::BIGINT AS comic_num,
       round(('0x' || substr(md5('42:view:' || comic_num), 1, 8))::BIGINT / 4294967296.0 * 10000, 0)::DOUBLE AS total_view
FROM comic_dim WHERE comic_num NOT IN (SELECT comic_num FROM comic_views WHERE comic_num IS NOT NULL)
