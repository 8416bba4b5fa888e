SELECT TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
       fields[2] AS title,
       fields[3] AS genres
FROM csv_fields
WHERE dataset = 'movies' AND movie_id IS NOT NULL AND title IS NOT NULL
