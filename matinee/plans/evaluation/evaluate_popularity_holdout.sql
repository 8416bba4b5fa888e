WITH counted AS (
    SELECT 'all_ratings' AS variant, movie_id, rating FROM clean_ratings
    UNION ALL
    SELECT 'without_holdouts', movie_id, rating FROM clean_ratings ANTI JOIN holdouts USING (user_id, movie_id, ts)
), rated AS (
    SELECT variant, movie_id, coalesce(avg(rating), 0) AS r, count(rating) AS v,
           avg(r) OVER (PARTITION BY variant) AS c, quantile_cont(v, 0.75) OVER (PARTITION BY variant) AS m
    FROM (SELECT movie_id, unnest(['all_ratings', 'without_holdouts']) AS variant FROM clean_movies)
    LEFT JOIN counted USING (variant, movie_id)
    GROUP BY variant, movie_id
), rankings AS (
    SELECT variant, movie_id,
           row_number() OVER (PARTITION BY variant
                              ORDER BY round(if(v + m = 0, c, (v * r + m * c) / (v + m)), 9) DESC, movie_id) AS place
    FROM rated
), lists AS (
    SELECT variant AS hitter, user_id, movie_id, row_number() OVER (PARTITION BY variant, user_id ORDER BY place) AS hit
    FROM (SELECT user_id, unnest(range(1, count(*) + 21)) AS place FROM histories GROUP BY user_id)
    JOIN rankings USING (place)
    ANTI JOIN histories USING (user_id, movie_id)
), grid AS (
    SELECT variant, unnest([5, 10, 15, 20]) AS k, (SELECT count(*) FROM holdouts) AS users_evaluated
    FROM unnest(['all_ratings', 'without_holdouts']) AS variants (variant)
)
SELECT variant, k, users_evaluated,
       count(hit) / nullif(users_evaluated, 0) AS hit_rate,
       coalesce(sum(1 / hit), 0) / nullif(users_evaluated, 0) AS mrr,
       coalesce(sum(1 / log2(hit + 1)), 0) / nullif(users_evaluated, 0) AS ndcg
FROM grid LEFT JOIN (FROM lists JOIN holdouts USING (user_id, movie_id)) ON hitter = variant AND hit <= k
GROUP BY variant, k, users_evaluated
