SELECT movie_id, title,
       coalesce(genres, 'Unknown') AS genres,
       string_split(coalesce(genres, 'Unknown'), '|') AS genre_list,
       TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)[\t-\r\x{85}\p{Z}]*$', 1) AS INT) AS release_year
FROM clean_movies
