WITH seen AS (
    SELECT user_id, movie_id FROM rating_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, movie_id FROM clean_ratings SEMI JOIN rating_events USING (user_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, movie_id
FROM (SELECT user_id, unnest(range(1, count(*) + 21)) AS place FROM seen GROUP BY user_id)
JOIN (SELECT movie_id, rank AS place FROM popularity_rank) USING (place)
ANTI JOIN seen USING (user_id, movie_id)
QUALIFY rank <= 20
