-- uses: numbered_bars
WITH parts AS (
    SELECT *, close - least(low, previous_close) AS bp,
           greatest(high, previous_close) - least(low, previous_close) AS tr
    FROM numbered_bars
), shares AS (
    SELECT *,
        sum(bp) OVER (w ROWS 6 PRECEDING) / nullif(sum(tr) OVER (w ROWS 6 PRECEDING), 0) AS a7,
        sum(bp) OVER (w ROWS 13 PRECEDING) / nullif(sum(tr) OVER (w ROWS 13 PRECEDING), 0) AS a14,
        sum(bp) OVER (w ROWS 27 PRECEDING) / nullif(sum(tr) OVER (w ROWS 27 PRECEDING), 0) AS a28
    FROM parts
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts,
       if(n >= 29, 100 * (4 * coalesce(a7, 0) + 2 * coalesce(a14, 0) + coalesce(a28, 0)) / 7, NULL)
           AS ultosc
FROM shares
