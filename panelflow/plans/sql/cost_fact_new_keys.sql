-- Cost rows for dimension keys without a cost row.
SELECT comic_num::BIGINT AS comic_num, CAST(length(max(safe_title)) * 5.0 AS DECIMAL(13, 1)) AS cost_euro
FROM comic_dim WHERE comic_num NOT IN (SELECT comic_num FROM comic_cost WHERE comic_num IS NOT NULL)
GROUP BY comic_num
