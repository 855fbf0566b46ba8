-- uses: ingest_bars, downloaded_bars
SELECT ticker, ts, open, high, low, close, volume, 'kept' AS origin
FROM ingest_bars ANTI JOIN downloaded_bars USING (ticker, ts)
UNION ALL
SELECT ticker, ts, open, high, low, close, volume, 'replaced'
FROM downloaded_bars SEMI JOIN ingest_bars USING (ticker, ts)
UNION ALL
SELECT ticker, ts, open, high, low, close, volume, 'inserted'
FROM downloaded_bars ANTI JOIN ingest_bars USING (ticker, ts)
