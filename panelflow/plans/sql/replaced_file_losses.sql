-- Ids of superseded files that the batch's newest file no longer holds.
WITH f AS (SELECT batch, max(landed_at) AS newest FROM comic_landing GROUP BY batch
           HAVING count(DISTINCT landed_at) > 1),
old AS (SELECT l.batch, l.request_id, count(*) AS n, bool_or(l.http_status = 200) AS ok
        FROM comic_landing l JOIN f USING (batch) WHERE l.landed_at < f.newest GROUP BY ALL),
cur AS (SELECT DISTINCT l.batch, l.request_id FROM comic_landing l JOIN f USING (batch)
        WHERE l.landed_at = f.newest)
SELECT o.batch, o.request_id, o.n::BIGINT AS superseded_rows, o.ok AS had_success
FROM old o ANTI JOIN cur c ON o.batch = c.batch AND o.request_id = c.request_id
