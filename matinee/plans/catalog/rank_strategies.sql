WITH scaled AS (
    SELECT *, (rating_count - min(rating_count) OVER ())
              / (max(rating_count) OVER () - min(rating_count) OVER () + 1e-9) AS scaled_votes
    FROM default_selection
), scored AS (
    SELECT movie_id, avg_rating,
           unnest(['weighted', 'average', 'votes', 'blend']) AS strategy,
           unnest([weighted_score, avg_rating, rating_count,
                   0.5 * weighted_score + 0.35 * avg_rating + 0.15 * scaled_votes]) AS rank_score
    FROM scaled
)
SELECT strategy, movie_id, rank_score,
       row_number() OVER (PARTITION BY strategy
                          ORDER BY round(rank_score, 9) DESC, round(avg_rating, 9) DESC, movie_id) AS rank
FROM scored
