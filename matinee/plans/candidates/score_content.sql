WITH tastes AS (
    SELECT user_id, term, weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY user_id)), 0) AS taste
    FROM user_profiles
)
SELECT user_id, movie_id, coalesce(sum(taste * weight), 0) AS content_score
FROM (SELECT DISTINCT user_id, movie_id FROM rank_candidates)
LEFT JOIN unit_term_weights USING (movie_id)
LEFT JOIN tastes USING (user_id, term)
GROUP BY ALL
