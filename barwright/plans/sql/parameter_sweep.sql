-- uses: sweep_configs as configs, strategy_summary
SELECT varied, setting, strategy_summary.* EXCLUDE (config_id)
FROM strategy_summary JOIN configs USING (config_id)
