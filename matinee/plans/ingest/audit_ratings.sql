WITH checked AS (
    SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'missing_field'
                   WHEN NOT isfinite(rating) THEN 'not_finite' END AS fault
    FROM ratings
), judged AS (
    SELECT CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY fault, user_id, movie_id, ts ORDER BY rating DESC) > 1
                    THEN 'duplicate'
                WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
                WHEN movie_id NOT IN (SELECT movie_id FROM clean_movies) THEN 'unknown_movie'
                ELSE 'ok' END AS found
    FROM checked
)
SELECT finding, count(found) AS row_count
FROM unnest(['missing_field', 'not_finite', 'duplicate', 'out_of_range', 'unknown_movie', 'ok']) AS findings (finding)
LEFT JOIN judged ON found = finding
GROUP BY finding
