SELECT * EXCLUDE (requested_k) FROM coverage_by_size WHERE requested_k = 10
