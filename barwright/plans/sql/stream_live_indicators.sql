-- uses: first_arrivals as bars, wilder_averages, volume_lines
SELECT ticker, ts, bar_id, rsi, atr, obv
FROM bars JOIN wilder_averages USING (ticker, ts) JOIN volume_lines USING (ticker, ts)
