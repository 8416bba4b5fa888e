SELECT user_id, term, sum(weight) AS weight
FROM clean_ratings JOIN content_term_weights USING (movie_id)
WHERE rating >= 4
GROUP BY ALL
