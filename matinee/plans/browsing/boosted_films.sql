SELECT passing_films.*,
       (CASE state WHEN 'liked' THEN 0.6 WHEN 'disliked' THEN -0.8 ELSE 0 END
        + if(list_has_any(genre_list, liked_genres), 0.12, 0)
        - if(list_has_any(genre_list, disliked_genres), 0.15, 0))::DOUBLE AS boost
FROM passing_films LEFT JOIN feedback_state USING (user_id, movie_id) LEFT JOIN genre_tastes USING (user_id)
