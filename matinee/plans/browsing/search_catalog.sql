WITH found AS MATERIALIZED (
    SELECT query_text, movie_id
    FROM (SELECT DISTINCT query_text, movie_id, search_text FROM passing_films JOIN typed_queries USING (request_id))
    WHERE try(regexp_matches(search_text, query_text))
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(personal_score, 9) DESC, round(avg_rating, 9) DESC,
                                                           rating_count DESC, movie_id)::INT AS rank,
       movie_id, title, personal_score
FROM personal_scores JOIN typed_queries USING (request_id) JOIN found USING (query_text, movie_id)
QUALIFY rank <= 25
