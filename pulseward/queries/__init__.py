"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, sf_dir)``.

Queries that write output use a new scratch directory. Each module has a companion ``*_sql`` module with the
equivalent DuckDB SQL; the tests compare their results.
"""
