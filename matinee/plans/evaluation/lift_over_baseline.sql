WITH measured AS (
    SELECT recommender, unnest(['hit_rate', 'mrr', 'ndcg', 'coverage']) AS metric,
           unnest([hit_rate, mrr, ndcg, coverage]) AS value
    FROM metric_snapshot
    WHERE requested_k = 10
)
SELECT metric,
       max(value) FILTER (recommender = 'trial') AS model_value,
       max(value) FILTER (recommender != 'trial') AS baseline_value,
       100 * (model_value - baseline_value) / nullif(baseline_value, 0) AS lift_percent
FROM unnest(['hit_rate', 'mrr', 'ndcg', 'coverage']) AS metrics (metric) LEFT JOIN measured USING (metric)
GROUP BY metric
