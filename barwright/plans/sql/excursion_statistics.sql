-- uses: excursion_values
SELECT ratio, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS maximum
FROM (VALUES ('high_ratio'), ('low_ratio'), ('next_low_ratio')) AS names (ratio)
LEFT JOIN excursion_values USING (ratio)
GROUP BY ratio
