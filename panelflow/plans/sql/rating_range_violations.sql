-- Ratings outside 1.0 to 10.0.
SELECT comic_num::BIGINT AS comic_num, total_rating FROM comic_reviews WHERE total_rating < 1.0 OR total_rating > 10.0
