"""Yearly development indicators: the staging panel, data quality checks and subsequent corrections."""
