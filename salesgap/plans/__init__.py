"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that depend on a week or a marketplace also take ``run``. Jobs that write tables take
``output_dir``; if it is omitted they write to a temporary directory, making the call a dry run.

Each module has a companion ``<module>_sql`` with reference queries in DuckDB SQL, written for
clarity rather than scale. The tests validate job output against those queries.
"""
