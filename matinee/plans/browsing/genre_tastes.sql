SELECT user_id, list(genre) FILTER (liked) AS liked_genres, list(genre) FILTER (disliked) AS disliked_genres
FROM feedback_genres
GROUP BY user_id
