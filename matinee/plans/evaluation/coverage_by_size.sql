WITH shown AS (
    SELECT recommender AS shown_by, movie_id, min(rank) AS best_rank
    FROM rank_candidates SEMI JOIN holdouts USING (user_id) SEMI JOIN clean_movies USING (movie_id)
    GROUP BY ALL
), grid AS (
    SELECT recommender, unnest(range(5, 26))::INT AS requested_k, (SELECT count(*) FROM clean_movies) AS catalog_size
    FROM recommender_names
)
SELECT recommender, requested_k, count(movie_id) AS films_shown, catalog_size,
       count(movie_id) / greatest(catalog_size, 1) AS coverage
FROM grid LEFT JOIN shown ON shown_by = recommender AND best_rank <= requested_k
GROUP BY recommender, requested_k, catalog_size
