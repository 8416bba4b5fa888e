WITH entries AS (
    SELECT user_id, recommender, movie_id, max(score) AS score
    FROM candidate_scores
    WHERE movie_id IS NOT NULL AND isfinite(score)
    GROUP BY ALL
)
SELECT *,
       coalesce((score - min(score) OVER own) / nullif(max(score) OVER own - min(score) OVER own, 0), 0)
           AS scaled_score,
       row_number() OVER (own ORDER BY score DESC, movie_id)::INT AS rank
FROM entries
WINDOW own AS (PARTITION BY user_id, recommender)
