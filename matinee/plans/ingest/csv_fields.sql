SELECT dataset,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM text_lines
WHERE trim(raw_line, ' ') != ''
  AND raw_line != CASE dataset WHEN 'ratings' THEN 'userId,movieId,rating,timestamp'
                               WHEN 'movies' THEN 'movieId,title,genres'
                               WHEN 'tags' THEN 'userId,movieId,tag,timestamp' END
