-- Per batch, how many successful responses carried each top-level key.
WITH js AS (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS j FROM comic_landing),
ok AS (
  SELECT batch, list_distinct(json_keys(j)) AS keys FROM js
  WHERE http_status = 200 AND json_type(j) = 'OBJECT'),
b AS (SELECT batch, count(*) AS responses FROM ok GROUP BY batch),
p AS (SELECT batch, k AS key_name, count(*) AS present FROM (SELECT batch, unnest(keys) AS k FROM ok) GROUP BY ALL),
e AS (SELECT unnest(['month', 'num', 'link', 'year', 'news', 'safe_title', 'transcript', 'alt', 'img',
                     'title', 'day']) AS key_name),
keys AS (SELECT b.batch, e.key_name FROM b, e UNION SELECT batch, key_name FROM p)
SELECT keys.batch, keys.key_name,
       keys.key_name IN ('month', 'num', 'link', 'year', 'news', 'safe_title', 'transcript', 'alt', 'img',
                         'title', 'day') AS expected,
       b.responses::BIGINT AS responses, coalesce(p.present, 0)::BIGINT AS present
FROM keys JOIN b USING (batch) LEFT JOIN p USING (batch, key_name)
