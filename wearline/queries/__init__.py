"""Predefined jobs and reports over a fleet's data directory (see ``sources.tables``).

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write use a new directory (see
``plans.staging.output_folder``); to choose the path, call the underlying job. The ``*_sql`` modules hold equivalent
DuckDB reference queries, written independently of the Spark plans, and the tests compare the two.
"""
