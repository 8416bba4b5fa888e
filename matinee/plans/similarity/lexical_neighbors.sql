WITH products AS (
    SELECT seed.movie_id AS seed_id, other.movie_id, seed.weight * other.weight AS product
    FROM ngram_tfidf seed JOIN ngram_tfidf other USING (term)
    UNION ALL
    SELECT movie_id, unnest((SELECT min(movie_id, 300) FROM clean_movies)), 0 FROM clean_movies
)
SELECT seed_id,
       row_number() OVER (PARTITION BY seed_id ORDER BY round(sum(product), 9) DESC, movie_id)::INT AS rank,
       movie_id,
       sum(product) AS sim
FROM products
WHERE seed_id != movie_id
GROUP BY seed_id, movie_id
QUALIFY rank <= 299
