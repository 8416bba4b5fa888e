SELECT *,
       CASE strategy WHEN 'weighted' THEN weighted_score WHEN 'average' THEN avg_rating WHEN 'votes' THEN rating_count
            ELSE w_weighted * weighted_score + w_average * avg_rating
                 + w_votes * (rating_count - min(rating_count) OVER request)
                   / (max(rating_count) OVER request - min(rating_count) OVER request + 1e-9) END AS rank_score,
       rank_score + boost AS personal_score
FROM boosted_films
WINDOW request AS (PARTITION BY request_id)
