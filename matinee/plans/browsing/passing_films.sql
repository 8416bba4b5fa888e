SELECT request.* EXCLUDE (genres), film.* EXCLUDE (genres)
FROM browse_requests request JOIN build_catalog film ON avg_rating >= min_avg AND rating_count >= min_votes
WHERE (len(request.genres) = 0 OR list_has_any(request.genres, genre_list))
  AND (release_year IS NULL OR release_year BETWEEN year_min AND year_max)
