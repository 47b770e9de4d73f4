-- Views per release date and their running total.
WITH p AS (SELECT d.release_date, sum(v.total_view) AS day_views
           FROM comic_dim d JOIN comic_views v ON d.comic_num = v.comic_num
           WHERE d.release_date IS NOT NULL AND v.total_view IS NOT NULL GROUP BY 1)
SELECT release_date, day_views::DOUBLE AS day_views,
       (sum(day_views) OVER (ORDER BY release_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS cumulative_views
FROM p
