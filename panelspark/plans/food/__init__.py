"""Zip download ingestion, the staging panel and data quality checks for the food-security bulk file."""
