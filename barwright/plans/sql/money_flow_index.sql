-- uses: numbered_bars
WITH moves AS (
    SELECT *, (high + low + close) / 3 AS tp, tp * coalesce(volume, 0) AS flow,
           tp - lag(tp) OVER (PARTITION BY ticker ORDER BY ts) AS move
    FROM numbered_bars
), flows AS (
    SELECT *, sum(if(move > 0, flow, 0)) OVER w AS up, sum(if(move < 0, flow, 0)) OVER w AS down
    FROM moves
    WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS 13 PRECEDING)
)
SELECT ticker, ts, if(n >= 15, if(up + down = 0, 0, 100 * up / (up + down)), NULL) AS mfi FROM flows
