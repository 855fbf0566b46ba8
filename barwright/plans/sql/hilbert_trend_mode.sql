-- uses: cycle_phase
WITH steps AS (
    SELECT *, phase - lag(phase) OVER w AS step,
           (sine > lead_sine AND lag(sine <= lead_sine) OVER w)
               OR (sine < lead_sine AND lag(sine >= lead_sine) OVER w) AS crossing,
           0.4 * mean_close + 0.3 * lag(mean_close, 1) OVER w + 0.2 * lag(mean_close, 2) OVER w
               + 0.1 * lag(mean_close, 3) OVER w AS line
    FROM cycle_phase
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)
), aged AS (
    SELECT *, n + 1 - max(if(crossing, n, 38)) OVER (PARTITION BY ticker ORDER BY ts) AS age
    FROM steps
)
SELECT ticker, ts,
       CASE WHEN n < 64 THEN 0
            WHEN abs(s / line - 1) >= 0.015 THEN 1
            WHEN age < m / 2 OR (step > 0.67 * 360 / m AND step < 1.5 * 360 / m) THEN 0
            ELSE 1 END AS ht_trendmod
FROM aged
