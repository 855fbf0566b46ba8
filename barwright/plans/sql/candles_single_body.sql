-- uses: candle_runs
SELECT ticker, ts,
    if(z.long AND if(z.white, z.ls, z.us) < z.tiny, z.colour, 0) AS cdlbelthold,
    if(z.long AND if(z.white, z.us, z.ls) < z.tiny, z.colour, 0) AS cdlclosingmarubozu,
    if(z.long AND z.bald, z.colour, 0) AS cdlmarubozu,
    if(z.long AND z.us < z.small AND z.ls < z.small, z.colour, 0) AS cdllongline,
    if(z.short AND z.us < z.small AND z.ls < z.small, z.colour, 0) AS cdlshortline,
    if(z.short AND z.us > z.body AND z.ls > z.body, z.colour, 0) AS cdlspinningtop,
    if(z.short AND z.us > 2 * z.body AND z.ls > 2 * z.body, z.colour, 0) AS cdlhighwave
FROM candle_runs
