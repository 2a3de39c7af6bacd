"""Batch jobs, organized by domain.

Each job takes a SparkSession and the landing directory and returns a DataFrame. Jobs that write tables also take
the warehouse directory; if it is omitted, tables are written to a new directory under `spark.checkpoint.dir`.
"""
