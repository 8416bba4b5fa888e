WITH pools AS MATERIALIZED (
    FROM (SELECT request_id, movie_id AS seed_id FROM resolve_titles) JOIN lexical_neighbors USING (seed_id)
    WHERE rank <= 249
), passing AS MATERIALIZED (
    SELECT * EXCLUDE (title, genre_list, search_text, search_query, picked_title) FROM boosted_films
), scored AS (
    SELECT request_id, seed_id, movie_id, sim, avg_rating, rating_count,
           CASE strategy WHEN 'weighted' THEN weighted_score
                         WHEN 'average' THEN avg_rating
                         WHEN 'votes' THEN rating_count
                ELSE w_weighted * weighted_score + w_average * avg_rating
                     + w_votes * (rating_count - min(rating_count) OVER pool)
                       / (max(rating_count) OVER pool - min(rating_count) OVER pool + 1e-9)
           END + boost AS personal_score
    FROM pools JOIN passing USING (request_id, movie_id)
    WINDOW pool AS (PARTITION BY request_id)
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(personal_score, 9) DESC, round(avg_rating, 9) DESC,
                                                           rating_count DESC, movie_id)::INT AS rank,
       seed_id, movie_id, sim, personal_score
FROM scored
QUALIFY rank <= 12
