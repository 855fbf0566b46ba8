-- uses: numbered_bars
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, ts, n, high - lag(high) OVER w AS up, lag(low) OVER w - low AS down,
           if(up > down AND up > 0, up, 0) AS plus, if(down > up AND down > 0, down, 0) AS minus,
           greatest(high, previous_close) - least(low, previous_close) AS tr
    FROM numbered_bars
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), sums (ticker, n, s_plus, s_minus, s_tr) AS (
    SELECT ticker, 14::BIGINT, sum(plus), sum(minus), sum(tr)
    FROM moves WHERE n BETWEEN 2 AND 14 GROUP BY ticker
    UNION ALL
    SELECT m.ticker, m.n, s_plus * 13 / 14 + plus, s_minus * 13 / 14 + minus, s_tr * 13 / 14 + tr
    FROM sums s JOIN moves m ON m.ticker = s.ticker AND m.n = s.n + 1
), lines AS MATERIALIZED (
    SELECT ticker, n, s_plus AS dm, s_minus AS minus_di,
           if(n >= 15, coalesce(100 * s_plus / nullif(s_tr, 0), 0), NULL) AS plus_di,
           if(n >= 15, coalesce(100 * abs(s_plus - s_minus) / nullif(s_plus + s_minus, 0), 0), NULL)
               AS dx
    FROM sums
), averaged (ticker, n, adx) AS (
    SELECT ticker, 28::BIGINT, avg(dx) FROM lines WHERE n <= 28 GROUP BY ticker
    UNION ALL
    SELECT l.ticker, l.n, (13 * adx + dx) / 14
    FROM averaged a JOIN lines l ON l.ticker = a.ticker AND l.n = a.n + 1
)
SELECT ticker, ts, dm, minus_di, plus_di, dx, adx,
       (adx + lag(adx, 13) OVER (PARTITION BY ticker ORDER BY ts)) / 2 AS adxr
FROM moves LEFT JOIN lines USING (ticker, n) LEFT JOIN averaged USING (ticker, n)
