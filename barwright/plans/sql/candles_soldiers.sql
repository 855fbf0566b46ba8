-- uses: candle_runs
SELECT ticker, ts,
    if(march AND in_step AND x.us < x.tiny AND y.us < y.tiny AND z.us < z.tiny
       AND y.body > x.body - x.far AND z.body > y.body - y.far AND NOT z.short, 100, 0)
        AS cdl3whitesoldiers,
    if(march AND in_step AND x.long AND x.us < x.small AND (
           (y.body < x.body - x.far AND z.body < y.body + y.near)
           OR z.body < y.body - y.far
           OR (z.body < y.body AND y.body < x.body AND (y.us > y.small OR z.us > z.small))
           OR (z.body < y.body AND z.us > z.body)), -100, 0) AS cdladvancedblock,
    if(march AND x.long AND y.long AND y.us < y.tiny AND z.short
       AND z.o >= y.c - z.body - y.near, -100, 0) AS cdlstalledpattern
FROM (
    SELECT *, x.white AND y.white AND z.white AND x.c < y.c AND y.c < z.c
              AND x.o < y.o AND y.o <= x.c + x.near AS march,
           y.o < z.o AND z.o <= y.c + y.near AS in_step
    FROM candle_runs
)
