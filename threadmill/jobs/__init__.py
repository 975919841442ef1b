"""Runnable jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs only wire tables to the plans, models and streams that implement the logic. Jobs that write output
accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each module has a companion `*_sql` module with an independent reference implementation in DuckDB SQL.
The tests validate job results against it.
"""
