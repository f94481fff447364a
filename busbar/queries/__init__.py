"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame without modifying the input directory. Queries
that write tables use a scratch warehouse inside the session's shared directory.
"""
