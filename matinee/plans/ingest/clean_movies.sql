SELECT movie_id, title, genres
FROM movies
WHERE movie_id IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC NULLS LAST) = 1
