"""Predefined batch jobs.

Every job takes a SparkSession and an input path, and returns a DataFrame. Options are passed as
keyword arguments. Jobs that write data accept ``output``; if it is omitted, they write to a
temporary directory under ``spark.checkpoint.dir`` that lasts until the application ends.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding job module,
using the default options. The tests check that both produce the same results.
"""
