SELECT genre, row_number() OVER (ORDER BY genre)::INT AS place
FROM (SELECT DISTINCT unnest(genre_list) AS genre FROM described_movies)
WHERE NOT regexp_full_match(genre, '[\t-\r\x{85}\p{Z}]*')
