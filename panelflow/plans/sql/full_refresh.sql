-- Mart rebuilt from the landing zone: dimension plus cost and the seeded view and rating draws.
WITH staged AS ({stage_landing}),
dim AS ({dimension_from_staging_over_staged})
SELECT d.*,
       CAST(length(d.safe_title) * 5.0 AS DECIMAL(13, 1)) AS cost_euro,
       round(('0x' || substr(md5('42:view:' || d.comic_num), 1, 8))::BIGINT / 4294967296.0 * 10000, 0)::DOUBLE
         AS total_view,
       round(1 + ('0x' || substr(md5('42:rating:' || d.comic_num), 1, 8))::BIGINT / 4294967296.0 * 9, 2)::DOUBLE
         AS total_rating
FROM dim d
