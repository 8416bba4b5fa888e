SELECT rank::INT AS rank, title, release_year, genres, round_even(avg_rating * 100, 0) / 100 AS avg_rating,
       rating_count AS votes, round_even(rank_score * 1000, 0) / 1000 AS score
FROM rank_strategies JOIN build_catalog USING (movie_id)
WHERE strategy = 'blend' AND rank <= 20
