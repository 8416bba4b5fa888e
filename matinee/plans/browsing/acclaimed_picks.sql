SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(personal_score, 9) DESC, round(avg_rating, 9) DESC, movie_id)::INT AS rank,
       movie_id, avg_rating, rating_count, personal_score
FROM personal_scores
WHERE avg_rating >= 4.2 AND rating_count >= 800
QUALIFY rank <= 10
