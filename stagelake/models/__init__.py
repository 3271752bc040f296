"""Lightweight sales models. Training aggregates all rows in Spark; predictions are column expressions."""
