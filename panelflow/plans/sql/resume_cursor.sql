-- Greatest id ever landed, failures included; 0 when none.
SELECT coalesce(max(id), 0)::BIGINT AS last_id FROM (
  SELECT request_id AS id FROM comic_landing
  UNION ALL SELECT raw_json.num AS id FROM comic_landing_legacy)
