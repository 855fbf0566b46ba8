-- uses: ingest_bars
WITH requested AS (
    SELECT ticker, count(*) AS requests,
           count(*) FILTER (status = 'ok') AS ok_requests,
           count(*) FILTER (status = 'empty') AS empty_requests,
           requests - ok_requests - empty_requests AS failed_requests,
           last(status ORDER BY download_id) AS last_status,
           max(fetched_at) FILTER (status = 'ok') AS last_ok_at
    FROM bar_downloads
    GROUP BY ticker
), held AS (
    SELECT ticker, count(*) AS bars, max(ts) AS last_stored_ts FROM ingest_bars GROUP BY ticker
)
SELECT requested.*, coalesce(bars, 0) AS stored_bars, last_stored_ts,
       if(ok_requests > 0, 'fresh', if(stored_bars > 0, 'fallback', 'skipped')) AS outcome
FROM requested LEFT JOIN held USING (ticker)
