-- uses: predictions
SELECT count(g) AS value_count, avg(g) AS mean, stddev_samp(g) AS std, min(g) AS minimum,
       quantile_cont(g, 0.1) AS q10, quantile_cont(g, 0.25) AS q25, quantile_cont(g, 0.5) AS q50,
       quantile_cont(g, 0.75) AS q75, quantile_cont(g, 0.95) AS q95, max(g) AS maximum
FROM (
    SELECT lead(close) OVER (PARTITION BY ticker ORDER BY ts) / nullif(close, 0) AS g
    FROM predictions
)
