-- uses: temporal_split
WITH named AS (
    SELECT ticker, ts, [
        'month_' || monthname(date), 'weekday_' || (isodow(date) - 1), 'ticker_' || ticker,
        'month_weekday_' || monthname(date) || '_' || (isodow(date) - 1)
    ] AS dummy_names
    FROM temporal_split
), levels AS (
    SELECT DISTINCT generate_subscripts(dummy_names, 1) AS kind, unnest(dummy_names) AS name
    FROM named
), vocabulary AS (
    SELECT list(name ORDER BY kind, name) AS words FROM levels
)
SELECT ticker, ts, dummy_names,
       [list_position(words, name) - 1 FOR name IN dummy_names] AS dummy_positions,
       len(words)::INT AS dummy_count
FROM named, vocabulary
