-- uses: numbered_bars, volume_lines
WITH RECURSIVE line AS MATERIALIZED (
    SELECT ticker, ts, n, ad FROM numbered_bars JOIN volume_lines USING (ticker, ts)
), averages (ticker, ts, n, fast, slow) AS (
    SELECT ticker, ts, n, ad, ad FROM line WHERE n = 1
    UNION ALL
    SELECT l.ticker, l.ts, l.n, fast + (ad - fast) / 2, slow + (ad - slow) * 2 / 11
    FROM averages a JOIN line l ON l.ticker = a.ticker AND l.n = a.n + 1
)
SELECT ticker, ts, if(n >= 10, fast - slow, NULL) AS adosc FROM averages
