WITH entries AS (
    FROM rank_candidates SEMI JOIN holdouts USING (user_id)
), offered AS (
    SELECT user_id, recommender, movie_id,
           row_number() OVER (PARTITION BY user_id, recommender ORDER BY rank) - 1 AS place
    FROM entries ANTI JOIN histories USING (user_id, movie_id)
    QUALIFY place < 20
    UNION ALL
    SELECT user_id, recommender, movie_id, 10000
    FROM (SELECT DISTINCT user_id, recommender FROM entries) JOIN recommend_popular USING (user_id)
), fused AS (
    SELECT user_id, recommender, movie_id,
           (0.45 * min(place) + 0.55 * coalesce(min(rank) - 1, 10000))::DOUBLE AS fused_score
    FROM offered LEFT JOIN popularity_rank USING (movie_id)
    GROUP BY ALL
)
SELECT user_id, recommender,
       row_number() OVER (PARTITION BY user_id, recommender ORDER BY fused_score, movie_id)::INT AS rank,
       movie_id, fused_score
FROM fused
QUALIFY rank <= 20
