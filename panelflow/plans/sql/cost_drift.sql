-- Stored costs that differ from five euros per character of the current safe title.
SELECT c.comic_num::BIGINT AS comic_num, c.cost_euro, CAST(length(d.safe_title) * 5.0 AS DECIMAL(13, 1)) AS expected_cost,
       d.safe_title
FROM comic_cost c JOIN comic_dim d ON c.comic_num = d.comic_num
WHERE c.cost_euro IS DISTINCT FROM CAST(length(d.safe_title) * 5.0 AS DECIMAL(13, 1))
