SELECT request_id, min(movie_id) AS movie_id, count(movie_id) AS matches
FROM browse_requests LEFT JOIN clean_movies ON title = picked_title
WHERE picked_title IS NOT NULL
GROUP BY request_id
