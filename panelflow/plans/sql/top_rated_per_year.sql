-- Best-rated comic per release year.
WITH y AS (SELECT comic_num, max(release_date) AS d FROM comic_dim GROUP BY comic_num HAVING max(release_date) IS NOT NULL),
r AS (SELECT comic_num, max(total_rating) AS rating FROM comic_reviews
      WHERE total_rating BETWEEN 1.0 AND 10.0 GROUP BY comic_num),
c AS (SELECT year(y.d) AS release_year, y.comic_num, r.rating FROM y JOIN r USING (comic_num))
SELECT release_year::INTEGER AS release_year, arg_max(comic_num, (rating, -comic_num))::BIGINT AS comic_num,
       max(rating) AS total_rating, count(*)::BIGINT AS rated_comics
FROM c GROUP BY release_year
