"""End-to-end batch jobs and reports.

Each takes a SparkSession and the input data directory, and returns its result as a DataFrame. Jobs
that publish output also take ``output_dir``, which defaults to a new directory under the session's
checkpoint directory. Each ``NAME_sql`` module holds DuckDB SQL reference queries for module
``NAME``, and the tests compare the two.
"""
