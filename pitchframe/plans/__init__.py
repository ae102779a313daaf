"""Football domain logic, expressed as DataFrame transformations.

Each package has up to three parts: transformation modules that build DataFrames from input tables,
``jobs`` with the entry points that run them on a data directory, and ``duckdb_sql`` with equivalent
reference queries that the tests compare job output against.
"""
