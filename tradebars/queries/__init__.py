"""Predefined jobs and reports over a folder of input tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Queries that write use
their own copies in the shared scratch folder; the input tables are never modified.

Each query module has a matching ``*_sql`` module with reference implementations in DuckDB SQL. The
tests compare their results.
"""
