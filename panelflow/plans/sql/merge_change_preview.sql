-- Keys a merge of the landing winners would insert or update, with the changed columns.
WITH staged AS ({stage_landing}),
w AS ({dimension_from_staging_over_staged}),
j AS (SELECT w.comic_num, t.comic_num AS t_num,
             t.comic_num IS NOT NULL AND w.title IS DISTINCT FROM t.title AS d_title,
             t.comic_num IS NOT NULL AND w.safe_title IS DISTINCT FROM t.safe_title AS d_safe_title,
             t.comic_num IS NOT NULL AND w.image_url IS DISTINCT FROM t.image_url AS d_image_url,
             t.comic_num IS NOT NULL AND w.alt_text IS DISTINCT FROM t.alt_text AS d_alt_text
      FROM w LEFT JOIN comic_dim t ON w.comic_num = t.comic_num),
g AS (SELECT comic_num, bool_or(t_num IS NOT NULL) AS present, bool_or(d_title) AS a, bool_or(d_safe_title) AS b,
             bool_or(d_image_url) AS c, bool_or(d_alt_text) AS d FROM j GROUP BY comic_num)
SELECT comic_num::BIGINT AS comic_num, CASE WHEN present THEN 'update' ELSE 'insert' END AS action,
       CASE WHEN present THEN list_filter(['title', 'safe_title', 'image_url', 'alt_text'],
            lambda x, i: [a, b, c, d][i]) ELSE []::VARCHAR[] END AS changed_columns
FROM g WHERE NOT present OR a OR b OR c OR d
