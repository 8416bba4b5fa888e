WITH boosted AS (
    SELECT user_id, recommender, movie_id, score,
           (CASE state WHEN 'liked' THEN 0.6 WHEN 'disliked' THEN -0.8 ELSE 0 END
            + if(list_has_any(genre_list, liked_genres), 0.12, 0)
            - if(list_has_any(genre_list, disliked_genres), 0.15, 0))::DOUBLE AS boost
    FROM rank_candidates
    LEFT JOIN described_movies USING (movie_id)
    LEFT JOIN feedback_state USING (user_id, movie_id)
    LEFT JOIN genre_tastes USING (user_id)
)
SELECT user_id, recommender,
       row_number() OVER (PARTITION BY user_id, recommender
                          ORDER BY round(score + boost, 9) DESC, movie_id)::INT AS rank,
       movie_id, boost, score + boost AS personal_score
FROM boosted
QUALIFY rank <= 10
