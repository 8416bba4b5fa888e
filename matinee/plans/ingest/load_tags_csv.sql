SELECT TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(fields[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
       fields[3] AS tag,
       TRY_CAST(regexp_extract(fields[4], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ts
FROM csv_fields
WHERE dataset = 'tags' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND tag IS NOT NULL AND ts IS NOT NULL
