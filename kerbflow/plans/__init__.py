"""Batch jobs and reports, one module per subject area.

A module has up to three kinds of function:

* transforms, which take and return DataFrames;
* ``run_*`` jobs, which take their input and output locations;
* named queries ``(spark, data_dir)``, which read their inputs from a dataset directory and write
  any published or stored output to a new scratch directory.

Each companion ``*_sql`` module holds the equivalent DuckDB reference queries for the tests.
"""
