SELECT TRY_CAST(regexp_extract(field_1, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
       field_2 AS gender,
       TRY_CAST(regexp_extract(field_3, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS age,
       TRY_CAST(regexp_extract(field_4, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS occupation,
       field_5 AS zip
FROM convert_dat_to_csv
WHERE dataset = 'users'
