-- Dimension keys missing from at least one fact.
WITH k AS (SELECT DISTINCT comic_num FROM comic_dim),
f AS (SELECT k.comic_num,
             k.comic_num NOT IN (SELECT comic_num FROM comic_cost WHERE comic_num IS NOT NULL) AS no_cost,
             k.comic_num NOT IN (SELECT comic_num FROM comic_views WHERE comic_num IS NOT NULL) AS no_view,
             k.comic_num NOT IN (SELECT comic_num FROM comic_reviews WHERE comic_num IS NOT NULL) AS no_rating
      FROM k)
SELECT comic_num::BIGINT AS comic_num, no_cost, no_view, no_rating FROM f WHERE no_cost OR no_view OR no_rating
