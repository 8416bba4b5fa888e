SELECT movie_id, bucket, tf * ln((SELECT count(*) + 1 FROM clean_movies) / (df + 1)) AS weight
FROM bucket_counts
