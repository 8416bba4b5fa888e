WITH train AS (
    FROM split_by_time WHERE split = 'train'
), scored AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS global_mean, movie_mean, user_mean
    FROM split_by_time
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    WHERE split = 'test'
)
SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor,
       count(*) AS scored_rows,
       sqrt(unnest([avg((rating - global_mean) ** 2), avg((rating - movie_mean) ** 2), avg((rating - user_mean) ** 2)]))
           AS rmse
FROM scored
