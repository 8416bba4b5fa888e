SELECT coalesce(min(release_year), 1900) AS min_year,
       coalesce(max(release_year), 2100) AS max_year,
       count(*) - count(release_year) AS undated_films
FROM described_movies
