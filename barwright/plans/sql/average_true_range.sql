-- uses: wilder_averages
SELECT ticker, ts, atr, 100 * atr / close AS natr FROM wilder_averages
