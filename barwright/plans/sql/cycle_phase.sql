-- uses: cycle_tracking
WITH recent AS (
    SELECT ticker, ts, n, close, s, m, floor(m + 0.5)::INT AS bars,
           list_reverse(list(coalesce(s, 0)) OVER w) AS smooth,
           list_reverse(list(close) OVER w) AS closes
    FROM numbered_bars LEFT JOIN (FROM cycle_tracking WHERE first_bar = 38) USING (ticker, n)
    WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS 49 PRECEDING)
), sums AS (
    SELECT *, list_sum([sin(2 * pi() * j / bars) * smooth[j + 1] FOR j IN range(bars)]) AS a,
           list_sum([cos(2 * pi() * j / bars) * smooth[j + 1] FOR j IN range(bars)]) AS b
    FROM recent
)
SELECT ticker, ts, n, s, m, list_avg(closes[1:bars]) AS mean_close,
       if(sqrt(a * a + b * b) < 1e-9 * close, 0, degrees(atan(a / b)) + if(b < 0, 180, 0))
           + 90 + 360 / m AS angle,
       if(angle > 315, angle - 360, angle) AS phase,
       sin(radians(phase)) AS sine, sin(radians(phase + 45)) AS lead_sine
FROM sums
