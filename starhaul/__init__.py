"""Starhaul: a data warehouse for orders, built on PySpark.

Loads CSV extracts of order lines, builds a star schema, runs data quality checks, and serves
reports, live tables and predictions.
"""

__version__ = "0.1.0"
