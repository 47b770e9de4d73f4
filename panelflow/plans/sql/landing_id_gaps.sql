-- Maximal runs of numbers in 1..top that were never requested nor staged.
WITH k AS (
  SELECT request_id AS n FROM comic_landing
  UNION SELECT raw_json.num FROM comic_landing_legacy WHERE raw_json.num IS NOT NULL
  UNION SELECT comic_num FROM comic_staging WHERE comic_num IS NOT NULL),
top AS (SELECT max(n) AS top FROM k),
missing AS (SELECT s.generate_series AS n FROM top, generate_series(1, top.top) s
            WHERE top.top >= 1 AND s.generate_series NOT IN (SELECT n FROM k)),
grp AS (SELECT n, n - row_number() OVER (ORDER BY n) AS g FROM missing)
SELECT min(n)::BIGINT AS gap_start, max(n)::BIGINT AS gap_end, count(*)::BIGINT AS missing
FROM grp GROUP BY g
