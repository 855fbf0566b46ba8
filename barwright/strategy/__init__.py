"""Backtests of trading strategies based on the model's predictions."""
