SELECT user_id, recommender, list(movie_id ORDER BY rank)[:20] AS movie_ids, list(title ORDER BY rank)[:20] AS titles
FROM rank_candidates ANTI JOIN clean_ratings USING (user_id, movie_id) LEFT JOIN clean_movies USING (movie_id)
GROUP BY user_id, recommender
