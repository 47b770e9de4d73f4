-- Releases per ISO weekday.
WITH r AS (SELECT DISTINCT comic_num, release_date FROM comic_dim WHERE release_date IS NOT NULL)
SELECT isodow(release_date)::INTEGER AS weekday, dayname(release_date) AS day_name, count(*)::BIGINT AS comics
FROM r GROUP BY ALL
