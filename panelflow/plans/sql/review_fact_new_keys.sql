-- Seeded rating draws for dimension keys without a review row.
SELECT DISTINCT comic_num::BIGINT AS comic_num,
       round(1 + ('0x' || substr(md5('42:rating:' || comic_num), 1, 8))::BIGINT / 4294967296.0 * 9, 2)::DOUBLE AS total_rating
FROM comic_dim WHERE comic_num NOT IN (SELECT comic_num FROM comic_reviews WHERE comic_num IS NOT NULL)
