"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

When passed ``Stores`` instead of a folder, a query reads the tables that jobs have written to a
review or job folder rather than their initial versions in the input.

Queries connect the tables to the operators and jobs using default settings. Any tables or models
they persist go to a new folder under ``spark.checkpoint.dir``; the input is never modified.

Where a result can be expressed in SQL, the sibling ``_sql`` module provides a DuckDB reference
query that the tests compare against.
"""
