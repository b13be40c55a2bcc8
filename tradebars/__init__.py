"""PySpark pipelines for aggregating, warehousing and reporting on one-minute market bars."""

__version__ = "0.1.0"
