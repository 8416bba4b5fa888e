WITH presses AS (
    SELECT user_id, movie_id, arg_max(reaction, event_id) AS reaction, max(event_id) AS event_id
    FROM feedback_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND reaction IN ('like', 'dislike', 'clear')
    GROUP BY ALL
)
SELECT user_id, movie_id, reaction || 'd' AS state, event_id
FROM presses
WHERE reaction != 'clear' AND NOT EXISTS (
    FROM feedback_events later
    WHERE later.reaction = 'reset' AND later.user_id = presses.user_id AND later.event_id > presses.event_id
)
