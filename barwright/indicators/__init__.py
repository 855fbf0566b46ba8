"""Technical indicators and candlestick patterns, defined as studies over a panel of bars.

Each function takes the indicator's periods and returns a ``Study``. Studies passed to
``Panel.compute`` together share one shuffle. Values are null during an indicator's warm-up.
"""
