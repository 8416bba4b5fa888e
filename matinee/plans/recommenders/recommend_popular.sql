WITH reachable AS (
    SELECT user_id, unnest(range(1, count(*) + 21)) AS global_rank FROM histories GROUP BY user_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY global_rank)::INT AS rank, movie_id, global_rank
FROM reachable
JOIN (SELECT movie_id, rank AS global_rank FROM popularity_rank) USING (global_rank)
ANTI JOIN histories USING (user_id, movie_id)
QUALIFY rank <= 20
