-- uses: numbered_bars
SELECT ticker, ts,
       sum(if(high > low, coalesce(volume, 0) * ((close - low) - (high - close)) / (high - low), 0))
           OVER w AS ad,
       sum(CASE WHEN n = 1 OR close > previous_close THEN coalesce(volume, 0)
                WHEN close < previous_close THEN -coalesce(volume, 0)
                ELSE 0 END) OVER w AS obv,
       ln(if(volume > 0, volume, NULL)) AS ln_volume
FROM numbered_bars
WINDOW w AS (PARTITION BY ticker ORDER BY ts)
