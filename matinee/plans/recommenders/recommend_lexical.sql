SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, seed_id, movie_id, sim
FROM seed_movies
JOIN lexical_neighbors AS pools (seed_id, place, movie_id, sim) USING (seed_id)
ANTI JOIN histories USING (user_id, movie_id)
QUALIFY rank <= 20
