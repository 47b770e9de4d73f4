-- Mart summary per release year.
WITH m AS ({publish_mart})
SELECT year(release_date)::INTEGER AS release_year, count(DISTINCT comic_num)::BIGINT AS comics,
       count(*)::BIGINT AS mart_rows, CAST(sum(cost_euro) AS DECIMAL(23, 1)) AS total_cost,
       avg(total_view)::DOUBLE AS avg_view, avg(total_rating)::DOUBLE AS avg_rating
FROM m GROUP BY 1
