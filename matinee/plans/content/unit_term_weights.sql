SELECT movie_id, term, weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)), 0) AS weight
FROM content_term_weights
