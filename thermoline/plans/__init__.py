"""Batch jobs that compose operators into models, run data quality checks and publish the results."""
