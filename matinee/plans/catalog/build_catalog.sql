WITH rated AS (
    SELECT described_movies.*, coalesce(avg(rating), 0) AS avg_rating, count(rating) AS rating_count
    FROM described_movies LEFT JOIN clean_ratings USING (movie_id)
    GROUP BY ALL
), with_priors AS (
    SELECT *, avg(avg_rating) OVER () AS c, quantile_cont(rating_count, 0.75) OVER () AS m FROM rated
)
SELECT * EXCLUDE (c, m),
       if(rating_count + m = 0, c, (rating_count * avg_rating + m * c) / (rating_count + m)) AS weighted_score,
       lower(title || ' ' || genres) AS search_text
FROM with_priors
