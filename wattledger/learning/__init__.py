"""Spark ML models trained on historical portfolio data to score new workbooks and forecasts."""
