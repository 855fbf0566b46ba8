-- uses: test_predictions, stored_configs as configs
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY probability DESC, ticker, ts) AS place
    FROM test_predictions
    WHERE probability IS NOT NULL
)
SELECT config_id, ticker, ts, date, probability, place::INT AS day_rank,
       probability - threshold + 0.01 AS weight,
       weight / sum(weight) OVER (PARTITION BY config_id, date) AS share
FROM ranked, configs
WHERE probability >= threshold AND (top_k IS NULL OR place <= top_k)
