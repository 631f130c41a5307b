"""End-to-end jobs composed from the operators.

`hotspots` and `maintenance` contain the jobs that take input and output paths. The other functions
take a SparkSession and a data directory (see `sources.tables`) and return a DataFrame. Where a
result can be specified exactly, a sibling `_sql` module provides a brute-force DuckDB reference
query that the tests compare against.
"""
