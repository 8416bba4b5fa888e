WITH counted AS (
    SELECT ts, count(*) OVER (ORDER BY ts) AS so_far, count(*) OVER () AS total FROM clean_ratings
)
SELECT user_id, movie_id, ts, rating,
       if(ts <= (SELECT min(ts) FROM counted WHERE 5 * so_far >= 4 * total), 'train', 'test') AS split
FROM clean_ratings
