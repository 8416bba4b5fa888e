SELECT * FROM build_catalog WHERE avg_rating >= 3.5 AND rating_count >= 200
