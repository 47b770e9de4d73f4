-- Polls, failed calls and unusable bodies per UTC day of the latest-record endpoint.
WITH b AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM api_polls),
p AS (
  SELECT CAST(timezone('UTC', poll_time) AS DATE) AS day, http_status,
         (json_type(j) = 'OBJECT'
          AND ((json_type(j, '$.num') IN ('UBIGINT', 'BIGINT'))
               OR (json_type(j, '$.num') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.num'), '[0-9]+')))) AS usable
  FROM b)
SELECT day, count(*)::BIGINT AS polls,
       (count(*) FILTER (WHERE http_status <> 200))::BIGINT AS failed,
       (count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(usable, false)))::BIGINT AS bad_body,
       ((count(*) - count(*) FILTER (WHERE http_status <> 200)
         - count(*) FILTER (WHERE http_status = 200 AND NOT coalesce(usable, false))) / count(*))::DOUBLE
         AS availability
FROM p GROUP BY day
