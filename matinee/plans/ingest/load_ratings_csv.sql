SELECT user_id, movie_id, max(rating) AS rating, ts
FROM valid_rating_records
GROUP BY ALL
