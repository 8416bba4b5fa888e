SELECT recommender, requested_k, k AS grid_k, hit_rate, mrr, ndcg, coverage
FROM coverage_by_size JOIN metric_curves USING (recommender)
QUALIFY row_number() OVER (PARTITION BY recommender, requested_k ORDER BY abs(k - requested_k)) = 1
