SELECT (SELECT count(*) FROM holdouts) AS users_evaluated,
       max(hit_rate) AS best_hit_rate,
       max(hit_rate) - min(hit_rate) AS hit_rate_spread,
       max(mrr) AS best_mrr,
       max(coverage) AS best_coverage
FROM metric_snapshot
WHERE requested_k = 10
