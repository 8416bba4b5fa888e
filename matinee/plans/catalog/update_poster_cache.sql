SELECT movie_id, poster_url, false AS added FROM poster_cache
UNION ALL
SELECT movie_id, poster_url, true FROM resolve_posters WHERE tier != 'cache'
