SELECT movie_id, weighted_score, row_number() OVER (ORDER BY round(weighted_score, 9) DESC, movie_id) AS rank
FROM build_catalog
