WITH texts AS (
    SELECT movie_id,
           regexp_extract_all(lower(regexp_replace(title, '\([0-9]{4}\)$', '') || ' ' || genres), '[\p{L}\p{N}_]{2,}')
               AS words
    FROM described_movies
), words AS (
    FROM (SELECT movie_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN stop_words USING (word)
), terms AS (
    SELECT movie_id, word AS term FROM words
    UNION ALL
    SELECT movie_id, word || ' ' || lead(word) OVER (PARTITION BY movie_id ORDER BY place) FROM words
), weighted AS (
    SELECT movie_id, term, count(*) OVER (PARTITION BY term) AS df,
           count(*) * (ln((SELECT count(*) + 1 FROM texts) / (df + 1)) + 1) AS raw
    FROM terms
    WHERE term IS NOT NULL
    GROUP BY movie_id, term
)
SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM weighted
WHERE df >= 2
