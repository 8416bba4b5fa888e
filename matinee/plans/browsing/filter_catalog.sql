SELECT request_id, count(movie_id) AS matches, min(rating_count) AS least_votes, max(rating_count) AS most_votes
FROM browse_requests LEFT JOIN passing_films USING (request_id)
GROUP BY request_id
