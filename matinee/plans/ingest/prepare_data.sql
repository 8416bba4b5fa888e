WITH counts (table_name, valid, rows_written) AS (
    VALUES ('ratings', (SELECT count(*) FROM valid_rating_records), (SELECT count(*) FROM load_ratings_csv)),
           ('movies', (SELECT count(*) FROM valid_movie_records), (SELECT count(*) FROM load_movies_csv)),
           ('tags', (SELECT count(*) FROM load_tags_csv), (SELECT count(*) FROM load_tags_csv))
)
SELECT table_name, count(dataset) AS lines_read, count(dataset) - valid AS invalid,
       valid - rows_written AS duplicates, rows_written
FROM counts LEFT JOIN csv_fields ON dataset = table_name
GROUP BY table_name, valid, rows_written
