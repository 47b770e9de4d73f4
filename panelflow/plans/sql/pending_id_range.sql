-- Ids above the landed cursor up to the newest head the API reports.
WITH u AS ({usable_polls}),
newest AS (SELECT arg_max(head, (poll_time, poll_id)) AS head FROM u),
cur AS (SELECT coalesce(max(id), 0) AS c FROM (SELECT request_id AS id FROM comic_landing
        UNION ALL SELECT raw_json.num FROM comic_landing_legacy))
SELECT s.generate_series::BIGINT AS id
FROM newest, cur, generate_series(cur.c + 1, newest.head) s
WHERE newest.head IS NOT NULL AND newest.head > cur.c
