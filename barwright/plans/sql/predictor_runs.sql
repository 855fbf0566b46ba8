-- uses: stored_predictors
SELECT strategy_configs.* EXCLUDE (config_id), config_id AS stored_id,
       replace(predictor, 'pred_threshold', 'probability') AS score_column,
       row_number() OVER () AS config_id
FROM strategy_configs, stored_predictors
