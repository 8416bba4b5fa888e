SELECT query_text,
       row_number() OVER (PARTITION BY query_text ORDER BY round(weighted_score, 9) DESC, round(avg_rating, 9) DESC,
                                                           rating_count DESC, movie_id)::INT AS rank,
       movie_id,
       count(*) OVER (PARTITION BY query_text) AS total_matches
FROM (SELECT DISTINCT query_text FROM typed_queries WHERE query_text != '')
JOIN build_catalog ON contains(search_text, query_text)
QUALIFY rank <= 25
