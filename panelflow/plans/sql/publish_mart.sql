-- The dimension with its three measures: left joins on the comic number.
SELECT d.comic_num, d.title, d.safe_title, d.image_url, d.alt_text, d.raw_transcript, d.external_link,
       d.news_section, d.release_date, c.cost_euro, v.total_view, r.total_rating
FROM comic_dim d
LEFT JOIN comic_cost c ON d.comic_num = c.comic_num
LEFT JOIN comic_views v ON d.comic_num = v.comic_num
LEFT JOIN comic_reviews r ON d.comic_num = r.comic_num
