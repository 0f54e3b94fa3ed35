"""The jobs, one package per area of work.

In each package, plain functions from DataFrames to DataFrames hold the rules, functions of a `Run`
store and publish their results, and `queries` offers both as functions of a session and a data folder.
The `.sql` files state the same results in DuckDB's SQL, as an independent check for the tests.
"""
