SELECT movie_id, avg_rating, rating_count,
       CASE WHEN avg_rating >= 4.2 AND rating_count >= 1000 THEN 'highly_rated'
            WHEN rating_count >= 2000 THEN 'popular'
            ELSE 'general' END AS reason
FROM build_catalog
