SELECT movie_id, title, genres
FROM valid_movie_records
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC NULLS LAST) = 1
