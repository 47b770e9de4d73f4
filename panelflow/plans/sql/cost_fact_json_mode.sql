-- Cost measured on the JSON-serialised safe title of each full-refresh winner.
WITH staged AS ({stage_landing}),
dim AS ({dimension_from_staging_over_staged})
SELECT comic_num, to_json(safe_title)::VARCHAR AS safe_title_json,
       CAST(length(to_json(safe_title)::VARCHAR) * 5.0 AS DECIMAL(13, 1)) AS cost_euro
FROM dim
