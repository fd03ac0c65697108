"""edgecast: Spark-native forecasting and prediction-market analysis.

The library turns stored schedule pages, exchange contract listings and
one-minute price candles into matched games, pregame quotes, leakage-safe
team features, calibration reports, classifier selection and fee-aware
backtests. Every operator is a function from DataFrames to DataFrames, so
the same code runs on a laptop and on a cluster.
"""

__all__ = ["config"]
