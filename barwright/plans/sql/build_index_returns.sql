WITH quotes AS (
    SELECT symbol, ts, arg_max(close, quote_id) AS close
    FROM index_bars
    WHERE isfinite(close) AND close > 0
    GROUP BY ALL
), growths AS (
    SELECT ts, 'growth_' || symbol AS name,
           close / lag(close, 1) OVER w AS g1, close / lag(close, 4) OVER w AS g4,
           close / lag(close, 7) OVER w AS g7, close / lag(close, 10) OVER w AS g10,
           close / lag(close, 15) OVER w AS g15
    FROM quotes
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), wide AS (
    PIVOT growths
    ON name IN ('growth_snp500', 'growth_dax', 'growth_dji', 'growth_vix', 'growth_gold',
                'growth_wti_oil', 'growth_brent_oil', 'growth_btc_usd')
    USING max(g1) AS "1h", max(g4) AS "4h", max(g7) AS "7h", max(g10) AS "10h", max(g15) AS "15h"
    GROUP BY ts
)
SELECT * FROM wide WHERE ts IN (SELECT ts FROM quotes WHERE symbol = 'snp500')
