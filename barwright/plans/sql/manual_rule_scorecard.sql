-- uses: rule_test_signals as test_signals, rule_names as names, predictor_scorecard
SELECT * FROM predictor_scorecard
