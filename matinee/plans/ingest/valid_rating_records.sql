SELECT TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(fields[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
       TRY_CAST(regexp_extract(fields[3], '^ *([0-9.eE+-]+) *$', 1) AS DOUBLE) AS rating,
       TRY_CAST(regexp_extract(fields[4], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ts
FROM csv_fields
WHERE dataset = 'ratings' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)
