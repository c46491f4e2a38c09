-- distinct_features
SELECT DISTINCT * FROM old_ways
