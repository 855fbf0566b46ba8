-- uses: manual_rule_signals
SELECT *
FROM (UNPIVOT manual_rule_signals ON COLUMNS('^pred_') INTO NAME predictor VALUE fires)
WHERE fires = 1 AND split = 'test'
