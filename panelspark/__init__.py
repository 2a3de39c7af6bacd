"""A country-by-year warehouse of development and food-security indicators, built on PySpark."""

__version__ = "0.1.0"
