SELECT column_name AS predictor FROM (DESCRIBE scored_bars) WHERE starts_with(predictor, 'pred_')
UNION
SELECT 'pred_threshold'
