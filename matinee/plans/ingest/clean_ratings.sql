SELECT user_id, movie_id, max(rating) AS rating, ts
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
GROUP BY ALL
