SELECT movie_id, term
FROM (SELECT movie_id, unnest(regexp_extract_all(lower(content_text), '[a-z0-9_]+')) AS term FROM content_text)
WHERE term NOT IN (SELECT word FROM stop_words)
