-- uses: test_signals
SELECT predictor, ticker, ts, date, growth_future_1h, 100 * (growth_future_1h - 1) AS gross,
       -0.2::DOUBLE AS fees, gross + fees AS net
FROM test_signals
