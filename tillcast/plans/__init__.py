"""Runnable queries and jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory in the shared scratch space. Each
module has a companion ``*_sql`` module with a DuckDB reference implementation, written for clarity rather than scale.
The tests compare the results of the two.
"""
