SELECT dataset,
       fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4, fields[5] AS field_5
FROM dat_fields
WHERE len(fields) <= CASE dataset WHEN 'ratings' THEN 4 WHEN 'movies' THEN 3 WHEN 'users' THEN 5 END
