WITH raw_keys (source_table, series, key_time, id) AS (
    SELECT 'fx_bars', ticker, ts, bar_id FROM fx_bars
    UNION ALL SELECT 'scored_bars', ticker, ts, score_id FROM scored_bars
    UNION ALL SELECT 'index_bars', symbol, ts, quote_id FROM index_bars
    UNION ALL
    SELECT 'macro_series', series_id, to_timestamp(epoch(obs_date)), obs_id FROM macro_series
)
SELECT source_table, series, key_time, count(*) AS row_count, count(DISTINCT id) AS versions
FROM raw_keys
GROUP BY ALL
HAVING count(*) > 1
