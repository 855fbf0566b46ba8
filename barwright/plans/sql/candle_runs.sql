-- uses: numbered_bars
-- Each bar z with the four before it: v, w, x and y, oldest first.
WITH measured AS (
    SELECT ticker, ts, n, open AS o, high AS h, low AS l, close AS c, abs(c - o) AS body,
           greatest(o, c) AS top, least(o, c) AS bot, h - top AS us, bot - l AS ls
    FROM numbered_bars
), shape AS (
    SELECT *, c >= o AS white, c < o AS black, if(c >= o, 100, -100) AS colour,
           if(n > 10, body > sum(body) OVER ten / 10, NULL) AS long,
           if(n > 10, body < sum(body) OVER ten / 10, NULL) AS short,
           if(n > 10, 0.1 * (sum(h - l) OVER ten / 10), NULL) AS tiny,
           if(n > 10, sum(us + ls) OVER ten / 10 / 2, NULL) AS small,
           if(n > 5, 0.05 * (sum(h - l) OVER five / 5), NULL) AS eq,
           if(n > 5, 0.2 * (sum(h - l) OVER five / 5), NULL) AS near,
           if(n > 5, 0.6 * (sum(h - l) OVER five / 5), NULL) AS far,
           body <= tiny AS doji, us < tiny AND ls < tiny AS bald
    FROM measured
    WINDOW ten AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           five AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, ts, lag(shape, 4) OVER run AS v, lag(shape, 3) OVER run AS w,
       lag(shape, 2) OVER run AS x, lag(shape, 1) OVER run AS y, shape AS z
FROM shape
WINDOW run AS (PARTITION BY ticker ORDER BY ts)
