SELECT user_id, movie_id, ts FROM leave_last_out WHERE split = 'holdout'
