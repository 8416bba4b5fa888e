SELECT drop_no, user_id, count(*) AS event_count
FROM rating_events
WHERE user_id IS NOT NULL
GROUP BY ALL
