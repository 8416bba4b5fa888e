SELECT user_id, genre, bool_or(state = 'liked') AS liked, bool_or(state = 'disliked') AS disliked
FROM (SELECT user_id, state, unnest(genre_list) AS genre FROM feedback_state JOIN described_movies USING (movie_id))
GROUP BY ALL
