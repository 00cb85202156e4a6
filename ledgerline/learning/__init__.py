"""Spark ML models. Predictions are advisory and never overwrite source data."""
