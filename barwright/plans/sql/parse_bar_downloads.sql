WITH bodies AS (
    SELECT download_id, ticker, string_split(body, chr(10)) AS lines
    FROM bar_downloads
    WHERE status = 'ok' AND body IS NOT NULL
), lines AS (
    SELECT download_id, ticker, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM bodies
), fields AS (
    SELECT *, string_split(line, ',') AS f,
           try_strptime(f[1][1:19], '%Y-%m-%d %H:%M:%S') AS local_time,
           TRY_CAST(f[1][21:22] AS INT) * 60 + TRY_CAST(f[1][24:25] AS INT) AS offset_minutes
    FROM lines
    WHERE line <> '' AND NOT starts_with(line, 'Datetime,')
), judged AS (
    SELECT *, coalesce(
        len(f) = 6
        AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:[0-5]\d')
        AND year(local_time) > 0 AND offset_minutes <= 18 * 60
        AND list_bool_and([
            regexp_full_match(x, '\d+(\.\d+)?')
            AND isfinite(TRY_CAST(x AS DOUBLE)) AND TRY_CAST(x AS DOUBLE) > 0
            FOR x IN f[2:5]
        ])
        AND regexp_full_match(f[6], '\d*'), false) AS accepted
    FROM fields
)
SELECT download_id, line_no, ticker, accepted,
       if(accepted, to_timestamp(epoch(local_time) - if(f[1][20] = '-', -60, 60) * offset_minutes),
          NULL) AS ts,
       if(accepted, TRY_CAST(f[2] AS DOUBLE), NULL) AS open,
       if(accepted, TRY_CAST(f[3] AS DOUBLE), NULL) AS high,
       if(accepted, TRY_CAST(f[4] AS DOUBLE), NULL) AS low,
       if(accepted, TRY_CAST(f[5] AS DOUBLE), NULL) AS close,
       if(accepted, TRY_CAST(f[6] AS DOUBLE), NULL) AS volume
FROM judged
