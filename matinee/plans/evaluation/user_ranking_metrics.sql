WITH truth AS (
    SELECT user_id, list(DISTINCT movie_id) AS films FROM split_by_time WHERE split = 'test' GROUP BY user_id
), judged AS (
    SELECT user_id, recommender, len(films) AS truth_size,
           count(*) FILTER (list_contains(films, movie_id)) AS hits,
           sum(if(list_contains(films, movie_id), 1 / log2(rank + 1), 0)) AS gain
    FROM rank_candidates JOIN truth USING (user_id)
    WHERE rank <= 20
    GROUP BY ALL
)
SELECT user_id, recommender, truth_size, hits, hits / 20 AS precision_at_k, hits / truth_size AS recall_at_k,
       gain / list_sum([1 / log2(place + 2) FOR place IN range(least(truth_size, 20))]) AS ndcg_at_k
FROM judged
