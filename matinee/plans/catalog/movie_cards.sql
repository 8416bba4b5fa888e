SELECT movie_id, title, release_year, genres, round_even(avg_rating * 100, 0) / 100 AS avg_rating, rating_count,
       reason, poster_url
FROM described_movies JOIN recommendation_reasons USING (movie_id) JOIN resolve_posters USING (movie_id)
