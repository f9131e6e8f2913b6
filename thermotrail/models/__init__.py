"""Filtering, forecasting, clustering and scoring models, fitted on sums that Spark aggregates over all rows."""
