-- uses: build_bar_features, build_index_returns, build_macro_table
SELECT 'bars' AS table_name, count(*) > 0 AS written, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM build_bar_features
UNION ALL
SELECT 'indexes', count(*) > 0, count(*), NULL,
       make_timestamp(epoch_us(min(ts)))::DATE, make_timestamp(epoch_us(max(ts)))::DATE
FROM build_index_returns
UNION ALL
SELECT 'macro', count(*) > 0, count(*), NULL, min(date), max(date) FROM build_macro_table
