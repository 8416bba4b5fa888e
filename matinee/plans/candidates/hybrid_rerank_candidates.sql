WITH scaled AS (
    SELECT user_id, recommender, movie_id, score, fit AS content_score,
           if(round(max(score) OVER own, 9) = round(min(score) OVER own, 9), 0,
              (score - min(score) OVER own) / (max(score) OVER own - min(score) OVER own)) AS scaled_own,
           if(round(max(fit) OVER own, 9) = round(min(fit) OVER own, 9), 0,
              (fit - min(fit) OVER own) / (max(fit) OVER own - min(fit) OVER own)) AS scaled_fit,
           0.75 * scaled_own + 0.25 * scaled_fit AS hybrid_score
    FROM rank_candidates JOIN score_content AS fits (user_id, movie_id, fit) USING (user_id, movie_id)
    WINDOW own AS (PARTITION BY user_id, recommender)
)
SELECT user_id, recommender,
       row_number() OVER (PARTITION BY user_id, recommender
                          ORDER BY round(hybrid_score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, genres, score, content_score, hybrid_score
FROM scaled LEFT JOIN clean_movies USING (movie_id)
QUALIFY rank <= 20
