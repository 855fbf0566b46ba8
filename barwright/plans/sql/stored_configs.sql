SELECT * FROM strategy_configs
