-- Titles shared by different comics once case and surrounding blanks are ignored.
WITH k AS (SELECT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title_key, comic_num FROM comic_dim)
SELECT title_key, count(DISTINCT comic_num)::BIGINT AS comics, min(comic_num)::BIGINT AS min_num,
       max(comic_num)::BIGINT AS max_num
FROM k WHERE title_key IS NOT NULL AND length(title_key) > 0 GROUP BY title_key HAVING count(DISTINCT comic_num) >= 2
