-- Requests per UTC day and HTTP status over both landing forms, with the day's share.
WITH r AS (
  SELECT CAST(timezone('UTC', ingestion_time) AS DATE) AS day, http_status FROM comic_landing
  UNION ALL
  SELECT CAST(timezone('UTC', ingestion_time) AS DATE), http_status FROM comic_landing_legacy),
g AS (SELECT day, http_status, count(*) AS requests FROM r GROUP BY ALL)
SELECT day, http_status, requests::BIGINT AS requests,
       (requests / sum(requests) OVER (PARTITION BY day))::DOUBLE AS share
FROM g
