"""Analyses of the indicator time series: gaps, trends and cross-country comparisons."""
