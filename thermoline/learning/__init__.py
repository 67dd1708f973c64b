"""Spark ML models trained on the cleaned readings and the fact table."""
