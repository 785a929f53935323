"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

A query that wraps a job runs it end to end in the shared scratch directory and returns the output it wrote. The
input directory is never modified.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL over views named after the tables. This
reference SQL favours clarity over speed, and the tests validate the queries against it.
"""
