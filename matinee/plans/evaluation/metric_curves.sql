WITH hits AS (
    SELECT recommender AS hitter, rank AS hit FROM rank_candidates JOIN holdouts USING (user_id, movie_id)
), grid AS (
    SELECT recommender, unnest([5, 10, 15, 20]) AS k, (SELECT count(*) FROM holdouts) AS users_evaluated
    FROM recommender_names
)
SELECT recommender, k, users_evaluated,
       count(hit) / nullif(users_evaluated, 0) AS hit_rate,
       coalesce(sum(1 / hit), 0) / nullif(users_evaluated, 0) AS mrr,
       coalesce(sum(1 / log2(hit + 1)), 0) / nullif(users_evaluated, 0) AS ndcg
FROM grid LEFT JOIN hits ON hitter = recommender AND hit <= k
GROUP BY recommender, k, users_evaluated
