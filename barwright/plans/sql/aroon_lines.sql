-- uses: numbered_bars
WITH recent AS (
    SELECT *, list_reverse(list(low) OVER w) AS lows, list_reverse(list(high) OVER w) AS highs
    FROM numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS 14 PRECEDING)
)
SELECT ticker, ts,
       if(n >= 15, 100 * (15 - list_position(lows, list_min(lows))) / 14, NULL) AS aroon_1,
       if(n >= 15, 100 * (15 - list_position(highs, list_max(highs))) / 14, NULL) AS aroon_2,
       aroon_2 - aroon_1 AS aroonosc
FROM recent
