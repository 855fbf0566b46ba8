-- uses: trade_outcomes, trading_calendar
SELECT *
FROM strategy_picks JOIN trade_outcomes USING (config_id, ticker, ts)
WHERE date IN (SELECT date FROM trading_calendar WHERE opens_positions)
