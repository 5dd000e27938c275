"""Predefined queries over a folder of survey tables.

Each takes `(spark, folder)` and returns a DataFrame. Queries that write output use a new path in
the shared checkpoint folder. To choose the output path, call the underlying job directly.
"""
