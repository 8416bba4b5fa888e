SELECT user_id, count(*) FILTER (state = 'liked') AS liked, count(*) FILTER (state = 'disliked') AS disliked
FROM (SELECT DISTINCT user_id FROM feedback_events WHERE user_id IS NOT NULL) LEFT JOIN feedback_state USING (user_id)
GROUP BY user_id
