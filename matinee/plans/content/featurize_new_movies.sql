SELECT movie_id, bucket, count(*) * ln((SELECT count(*) + 1 FROM clean_movies) / (coalesce(df, 0) + 1)) AS weight
FROM delivered_words
JOIN word_buckets USING (term)
LEFT JOIN (SELECT DISTINCT bucket, df FROM bucket_counts) USING (bucket)
GROUP BY movie_id, bucket, df
