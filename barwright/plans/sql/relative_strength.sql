-- uses: wilder_averages
SELECT ticker, ts, rsi, if(gain + loss = 0, 0, 100 * (gain - loss) / (gain + loss)) AS cmo
FROM wilder_averages
