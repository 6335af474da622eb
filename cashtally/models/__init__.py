"""Forecasting and ML models, fitted with MLlib on historical statistics aggregated in Spark."""
