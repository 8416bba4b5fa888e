SELECT user_id, movie_id AS seed_id, ts, rating >= 4 AS liked
FROM histories
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating >= 4 DESC, ts DESC, movie_id DESC) = 1
