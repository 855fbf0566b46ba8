SELECT config_id, 100::DOUBLE AS initial_capital, 0.58::DOUBLE AS threshold, 0.002::DOUBLE AS fees,
       top_k, stop_loss::DOUBLE AS stop_loss, take_profit::DOUBLE AS take_profit,
       0.995::DOUBLE AS lower_entry
FROM (VALUES ('four', 4, 1, 1.02), ('one', 1, 0.6, 1))
    AS rivals (config_id, top_k, stop_loss, take_profit)
