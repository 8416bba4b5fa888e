SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(personal_score, 9) DESC, round(avg_rating, 9) DESC, movie_id)::INT AS rank,
       movie_id, rank_score, personal_score
FROM personal_scores
QUALIFY rank <= 10
