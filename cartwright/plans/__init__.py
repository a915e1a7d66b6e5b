"""Batch jobs, grouped by business domain.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take
``out_dir``, the warehouse they publish to. The ``.sql`` file named after a job is an independent
reference implementation in DuckDB SQL.
"""
