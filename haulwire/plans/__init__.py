"""Named jobs and reports. Each is a function that takes a SparkSession and the directory of input tables.

``sql/`` contains the equivalent DuckDB queries, one file per function; the tests compare their results.
"""
