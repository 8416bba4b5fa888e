SELECT * FROM leave_last_out WHERE split = 'history'
