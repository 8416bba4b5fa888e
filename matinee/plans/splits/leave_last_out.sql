SELECT user_id, movie_id, ts, rating,
       if(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) = 1, 'holdout', 'history') AS split
FROM clean_ratings
QUALIFY count(*) OVER (PARTITION BY user_id) >= 8
