-- uses: numbered_bars
WITH RECURSIVE averages (ticker, n, fast, slow, fast_fix, slow_fix) AS (
    SELECT ticker, 26::BIGINT, avg(close) FILTER (n >= 15), avg(close),
           avg(close) FILTER (n >= 15), avg(close)
    FROM numbered_bars WHERE n <= 26 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, fast + (close - fast) * 2 / 13, slow + (close - slow) * 2 / 27,
           fast_fix + 0.15 * (close - fast_fix), slow_fix + 0.075 * (close - slow_fix)
    FROM averages a JOIN numbered_bars b ON b.ticker = a.ticker AND b.n = a.n + 1
), gaps AS MATERIALIZED (
    SELECT ticker, n, fast - slow AS gap, fast_fix - slow_fix AS gap_fix FROM averages
), signals (ticker, n, line, signal, line_fix, signal_fix) AS (
    SELECT ticker, 34::BIGINT, arg_max(gap, n), avg(gap), arg_max(gap_fix, n), avg(gap_fix)
    FROM gaps WHERE n <= 34 GROUP BY ticker
    UNION ALL
    SELECT g.ticker, g.n, gap, signal + 0.2 * (gap - signal),
           gap_fix, signal_fix + 0.2 * (gap_fix - signal_fix)
    FROM signals s JOIN gaps g ON g.ticker = s.ticker AND g.n = s.n + 1
)
SELECT ticker, ts, line AS macd, signal AS macdsignal, line - signal AS macdhist,
       line_fix AS macd_fix, signal_fix AS macdsignal_fix, line_fix - signal_fix AS macdhist_fix
FROM numbered_bars LEFT JOIN signals USING (ticker, n)
