WITH fields AS (
    SELECT json_extract(TRY_CAST(raw_line AS JSON), ['user_id', 'movie_id', 'rating', 'timestamp'])::VARCHAR[] AS field
    FROM text_lines
    WHERE dataset = 'events'
)
SELECT TRY_CAST(regexp_extract(field[1], '^-?[0-9]+$') AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(field[2], '^-?[0-9]+$') AS BIGINT) AS movie_id,
       TRY_CAST(field[3] AS DOUBLE) AS rating,
       TRY_CAST(regexp_extract(field[4], '^-?[0-9]+$') AS BIGINT) AS ts
FROM fields
WHERE user_id IS NOT NULL
