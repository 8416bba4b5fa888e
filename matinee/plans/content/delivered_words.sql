WITH words AS (
    SELECT movie_id, unnest(regexp_extract_all(lower(concat(title, ' ', genres)), '[a-z0-9_]+')) AS term
    FROM load_movies_csv
)
SELECT movie_id, term FROM words WHERE term NOT IN (SELECT word FROM stop_words)
