"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

A data directory contains the stored tables and raw line archives, each as `NAME.parquet`.
Queries that write tables put them in a new directory under `spark.checkpoint.dir`.

A query `name` is paired with `NAME_SQL`, a reference implementation in DuckDB SQL
written for clarity rather than scale. The tests compare their results.
"""
