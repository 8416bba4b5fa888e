SELECT movie_id, tier, fresh.poster_url,
       CASE WHEN cached.poster_url IS NULL THEN 'added'
            WHEN cached.poster_url = fresh.poster_url THEN 'unchanged'
            ELSE 'replaced' END AS change
FROM searched_posters AS fresh LEFT JOIN poster_cache AS cached USING (movie_id)
