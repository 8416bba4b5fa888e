WITH profiles AS (
    SELECT user_id, term, sum(weight) AS total
    FROM histories JOIN content_term_weights USING (movie_id)
    WHERE rating >= 4
    GROUP BY ALL
), tastes AS (
    SELECT user_id, term, total / nullif(sqrt(sum(total * total) OVER (PARTITION BY user_id)), 0) AS taste FROM profiles
), fitted AS (
    SELECT user_id, recommender, movie_id, score, coalesce(sum(taste * weight), 0) AS fit
    FROM rank_candidates
    SEMI JOIN holdouts USING (user_id)
    LEFT JOIN unit_term_weights USING (movie_id)
    LEFT JOIN tastes USING (user_id, term)
    GROUP BY ALL
), scaled AS (
    SELECT user_id, recommender, movie_id, unnest([0, 25, 50, 75, 100]) AS cf_percent,
           if(round(max(score) OVER own, 9) = round(min(score) OVER own, 9), 0,
              (score - min(score) OVER own) / (max(score) OVER own - min(score) OVER own)) AS scaled_own,
           if(round(max(fit) OVER own, 9) = round(min(fit) OVER own, 9), 0,
              (fit - min(fit) OVER own) / (max(fit) OVER own - min(fit) OVER own)) AS scaled_fit
    FROM fitted
    WINDOW own AS (PARTITION BY user_id, recommender)
), ranked AS (
    SELECT user_id, recommender, cf_percent, movie_id,
           row_number() OVER (
               PARTITION BY user_id, recommender, cf_percent
               ORDER BY round(cf_percent / 100 * scaled_own + (1 - cf_percent / 100) * scaled_fit, 9) DESC, movie_id
           ) AS hit
    FROM scaled ANTI JOIN histories USING (user_id, movie_id)
    QUALIFY hit <= 10
), grid AS (
    SELECT recommender, unnest([0, 25, 50, 75, 100]) AS cf_percent, count(DISTINCT user_id) AS users_evaluated
    FROM recommender_names LEFT JOIN fitted USING (recommender)
    GROUP BY recommender
)
SELECT recommender, cf_percent, users_evaluated,
       count(hit) / nullif(users_evaluated, 0) AS hit_rate,
       coalesce(sum(1 / log2(hit + 1)), 0) / nullif(users_evaluated, 0) AS ndcg
FROM grid LEFT JOIN (FROM ranked JOIN holdouts USING (user_id, movie_id)) USING (recommender, cf_percent)
GROUP BY recommender, cf_percent, users_evaluated
