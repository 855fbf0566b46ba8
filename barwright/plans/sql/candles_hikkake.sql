-- uses: candle_runs
WITH setups AS (
    SELECT ticker, ts, z.n AS n, z.c AS close,
           if(y.h < x.h AND y.l > x.l,
              CASE WHEN z.h < y.h AND z.l < y.l THEN 1 WHEN z.h > y.h AND z.l > y.l THEN -1 END,
              NULL) AS plain,
           if(x.h < w.h AND x.l > w.l AND if(plain = 1, x.c <= x.l + x.near, x.c >= x.h - x.near),
              plain, NULL) AS modified,
           if(plain = 1, y.h, y.l) AS level
    FROM candle_runs
), forms AS (
    SELECT *, unnest(['plain', 'modified']) AS form, unnest([plain, modified]) AS side FROM setups
), pending AS (
    SELECT *, last_value(if(side IS NULL, NULL, {'n': n, 'side': side, 'level': level})
                         IGNORE NULLS) OVER (PARTITION BY ticker, form ORDER BY n) AS setup
    FROM forms
), tested AS (
    SELECT *, side IS NULL AND n - setup.n <= 3 AND setup.side * (close - setup.level) > 0 AS beyond
    FROM pending
), scores AS (
    SELECT ticker, ts, form,
           CASE WHEN side IS NOT NULL THEN 100 * side
                WHEN n = min(n) FILTER (beyond) OVER (PARTITION BY ticker, form, setup.n)
                    THEN 200 * setup.side
                ELSE 0 END AS score
    FROM tested
)
SELECT ticker, ts, max(score) FILTER (form = 'plain') AS cdlhikkake,
       max(score) FILTER (form = 'modified') AS cdlhikkakemod
FROM scores
GROUP BY ALL
