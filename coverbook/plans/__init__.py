"""Warehouse jobs and reports, with one package per subject area.

In each package, `queries` runs the jobs on a directory of input tables, the other modules hold
DataFrame transformations, and `sql/` has the DuckDB reference queries that tests compare against.
"""
