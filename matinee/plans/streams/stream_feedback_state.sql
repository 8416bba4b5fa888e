SELECT * FROM feedback_state
