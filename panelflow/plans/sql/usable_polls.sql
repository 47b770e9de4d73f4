-- (shared) Polls with status 200 whose body is a JSON object with an integer num.
SELECT poll_id, poll_time, CAST(json_extract_string(j, '$.num') AS BIGINT) AS head
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM api_polls)
WHERE http_status = 200 AND json_type(j) = 'OBJECT'
  AND ((json_type(j, '$.num') IN ('UBIGINT', 'BIGINT'))
       OR (json_type(j, '$.num') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(j, '$.num'), '[0-9]+')))
