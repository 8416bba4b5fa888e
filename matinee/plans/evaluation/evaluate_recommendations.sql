WITH truth AS (
    SELECT user_id, first(movie_id ORDER BY ts DESC, movie_id DESC) AS newest FROM clean_ratings GROUP BY user_id
), judged AS (
    SELECT recommender, user_id, min(rank) FILTER (movie_id = newest AND rank <= 20) AS hit
    FROM rank_candidates JOIN truth USING (user_id)
    GROUP BY ALL
)
SELECT recommender, count(user_id) AS users_evaluated,
       count(hit) / 20 / nullif(users_evaluated, 0) AS precision_at_k,
       count(hit) / nullif(users_evaluated, 0) AS recall_at_k,
       coalesce(sum(1 / log2(hit + 1)), 0) / nullif(users_evaluated, 0) AS ndcg_at_k
FROM recommender_names LEFT JOIN judged USING (recommender)
GROUP BY recommender
