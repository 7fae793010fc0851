"""Batch jobs, with one package per domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and directories. The other modules
contain DataFrame transformations, and ``sql`` has the equivalent DuckDB reference queries for the tests.
"""
