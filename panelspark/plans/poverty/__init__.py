"""Poverty-index API jobs: JSON response ingestion, data quality checks and survey analysis."""
