SELECT movie_id, bucket, count(*) AS tf, count(*) OVER (PARTITION BY bucket) AS df
FROM content_words JOIN word_buckets USING (term)
GROUP BY movie_id, bucket
