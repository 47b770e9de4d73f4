-- Days between consecutive distinct release dates.
WITH d AS (SELECT release_date, count(DISTINCT comic_num) AS n FROM comic_dim WHERE release_date IS NOT NULL GROUP BY 1),
w AS (SELECT *, lag(release_date) OVER (ORDER BY release_date) AS previous_date FROM d)
SELECT release_date, previous_date, (release_date - previous_date)::INTEGER AS gap_days, n::BIGINT AS comics_on_date
FROM w WHERE previous_date IS NOT NULL
