-- uses: numbered_bars
-- The period is tracked from bar 13 and the phase from bar 38.
-- The lists hold the latest detrended and quadrature values, newest first.
WITH RECURSIVE smoothed AS (
    SELECT ticker, n, first_bar,
           if(n < first_bar, 0, (4 * close + 3 * lag(close, 1) OVER w + 2 * lag(close, 2) OVER w
                                 + lag(close, 3) OVER w) / 10) AS s
    FROM numbered_bars, (VALUES (13), (38)) AS starts (first_bar)
    WINDOW w AS (PARTITION BY ticker, first_bar ORDER BY ts)
), filtered AS MATERIALIZED (
    SELECT *, 0.0962 * s + 0.5769 * lag(s, 2) OVER v - 0.5769 * lag(s, 4) OVER v
              - 0.0962 * lag(s, 6) OVER v AS taps
    FROM smoothed
    WINDOW v AS (PARTITION BY ticker, first_bar ORDER BY n)
), walk (ticker, first_bar, n, s, ds, qs, i2, q2, re, im, p, m) AS (
    SELECT ticker, first_bar, n, s, list_resize([s], 10, s), list_resize([s], 7, s),
           s, s, s, s, s, s
    FROM filtered WHERE n = first_bar - 1
    UNION ALL
    SELECT ticker, first_bar, n, s, d, q, new_i, new_q, new_re, new_im,
           0.2 * greatest(least(greatest(least(
               if(new_re = 0 OR new_im = 0, p, 360 / degrees(atan(new_im / new_re))),
               1.5 * p), 0.67 * p), 50), 6) + 0.8 * p AS new_p,
           0.33 * new_p + 0.67 * m
    FROM (
        SELECT *,
            0.2 * (d[4] - (0.0962 * q[1] + 0.5769 * q[3] - 0.5769 * q[5] - 0.0962 * q[7]) * k)
                + 0.8 * i2 AS new_i,
            0.2 * (q[1] + (0.0962 * d[4] + 0.5769 * d[6] - 0.5769 * d[8] - 0.0962 * d[10]) * k)
                + 0.8 * q2 AS new_q,
            0.2 * (new_i * i2 + new_q * q2) + 0.8 * re AS new_re,
            0.2 * (new_i * q2 - new_q * i2) + 0.8 * im AS new_im
        FROM (
            SELECT f.ticker, f.first_bar, f.n, f.s, i2, q2, re, im, p, m, 0.075 * p + 0.54 AS k,
                   [taps * k] || ds[1:9] AS d,
                   [(0.0962 * (taps * k) + 0.5769 * ds[2] - 0.5769 * ds[4] - 0.0962 * ds[6]) * k]
                       || qs[1:6] AS q
            FROM walk JOIN filtered f
                ON f.ticker = walk.ticker AND f.first_bar = walk.first_bar AND f.n = walk.n + 1
        )
    )
)
SELECT ticker, first_bar, n, s, m, ds[4] AS inphase, qs[1] AS quadrature FROM walk
