SELECT user_id, min(drop_no) AS first_drop
FROM rating_events
WHERE user_id IS NOT NULL
GROUP BY user_id
