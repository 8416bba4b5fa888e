SELECT row_number() OVER (ORDER BY round(weighted_score, 9) DESC, round(avg_rating, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, release_year, avg_rating, rating_count, weighted_score
FROM default_selection
QUALIFY rank <= 10
