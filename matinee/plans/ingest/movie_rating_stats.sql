WITH raw AS (
    SELECT movie_id, count(*) FILTER (isfinite(rating)) AS raw_count, avg(rating) FILTER (isfinite(rating)) AS raw_avg
    FROM ratings
    WHERE movie_id IS NOT NULL
    GROUP BY movie_id
)
SELECT movie_id, raw_count, raw_avg, count(rating) AS clean_count, avg(rating) AS clean_avg
FROM raw LEFT JOIN clean_ratings USING (movie_id)
GROUP BY ALL
