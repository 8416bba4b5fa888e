SELECT movie_id, count(tag) AS tag_count,
       concat(title, ' ', replace(genres, '|', ' '), ' ', string_agg(tag, ' ' ORDER BY tag)) AS content_text
FROM clean_movies LEFT JOIN (FROM movie_tags WHERE user_id IS NOT NULL AND ts IS NOT NULL) USING (movie_id)
GROUP BY movie_id, title, genres
