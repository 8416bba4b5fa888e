SELECT row_number() OVER (ORDER BY title, movie_id) AS place, movie_id, title
FROM default_selection
