SELECT DISTINCT recommender FROM candidate_scores
