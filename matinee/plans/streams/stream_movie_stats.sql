SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating
FROM merge_rating_events
GROUP BY movie_id
