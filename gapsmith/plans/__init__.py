"""Predefined jobs. Each takes a SparkSession and a data directory, applies operators, and returns a DataFrame.

Jobs that also write tables or reports take an `output_dir`. Each job module has a companion `<name>_sql`
module of DuckDB reference queries, which the tests use to verify the jobs' results.
"""
