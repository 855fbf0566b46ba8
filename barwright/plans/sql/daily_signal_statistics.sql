-- uses: signals_per_date
SELECT predictor, count(*) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS maximum
FROM (SELECT predictor, signals::DOUBLE AS x FROM signals_per_date)
GROUP BY predictor
