"""Data quality checks for the inputs and the store: constraints, unique and foreign keys, freshness and readiness."""
