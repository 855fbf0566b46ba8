-- uses: price_transforms, rate_of_change, commodity_channel_index, stochastic_oscillators
-- uses: ultimate_oscillator, relative_strength, stochastic_rsi, simple_average_oscillators
-- uses: macd_lines, trix_line, aroon_lines, average_true_range, directional_movement, volume_lines
-- uses: money_flow_index, chaikin_oscillator, hilbert_cycle_period, hilbert_phase_sine
-- uses: hilbert_trend_mode, all_candles
SELECT *
FROM price_transforms
NATURAL JOIN rate_of_change NATURAL JOIN commodity_channel_index
NATURAL JOIN stochastic_oscillators NATURAL JOIN ultimate_oscillator
NATURAL JOIN relative_strength NATURAL JOIN stochastic_rsi
NATURAL JOIN simple_average_oscillators NATURAL JOIN macd_lines NATURAL JOIN trix_line
NATURAL JOIN aroon_lines NATURAL JOIN average_true_range NATURAL JOIN directional_movement
NATURAL JOIN volume_lines NATURAL JOIN money_flow_index NATURAL JOIN chaikin_oscillator
NATURAL JOIN hilbert_cycle_period NATURAL JOIN hilbert_phase_sine NATURAL JOIN hilbert_trend_mode
NATURAL JOIN all_candles
