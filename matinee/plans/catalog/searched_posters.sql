WITH films AS (
    SELECT *, regexp_replace(replace(regexp_replace(title, '\([0-9]{4}\)[\t-\r\x{85}\p{Z}]*$', ''), '`', ''),
                             '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS match_title
    FROM described_movies
), offers AS (
    SELECT movie_id, 1 AS preference, result_no, 'title_year' AS tier,
           'https://img.example/w342' || poster_path AS poster_url
    FROM films JOIN poster_results USING (match_title, release_year)
    WHERE poster_path != '' AND release_year > 1800
    UNION ALL
    SELECT movie_id, 2, result_no, 'title', 'https://img.example/w342' || poster_path
    FROM films JOIN poster_results USING (match_title)
    WHERE poster_path != ''
    UNION ALL
    SELECT movie_id, 3, 0, 'placeholder', 'https://blank.example/?text=' || replace(url_encode(title[:40]), '%20', '+')
    FROM films
)
SELECT movie_id, tier, poster_url
FROM offers
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY preference, result_no, poster_url) = 1
