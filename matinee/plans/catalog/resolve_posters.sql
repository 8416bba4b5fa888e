SELECT movie_id, if(cached.poster_url IS NULL, tier, 'cache') AS tier,
       coalesce(cached.poster_url, fresh.poster_url) AS poster_url
FROM searched_posters AS fresh LEFT JOIN poster_cache AS cached USING (movie_id)
