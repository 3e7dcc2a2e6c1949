"""Spark ML models: fraud scoring and customer segments."""
