"""Predefined queries for every job. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries read the input tables in `data_dir` with the default settings and write any output to a new
path under the shared checkpoint directory. `sql/<module>/<function>.sql` contains the equivalent
DuckDB query, where the result can be expressed in SQL.
"""
