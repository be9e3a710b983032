"""End-to-end jobs.

Each module holds, per job, a transformation over DataFrames, a ``*_job``
entry point taking ``(spark, base_dir)`` that reads the farm tables from
``base_dir``, and a ``*_SQL`` constant stating the same result in DuckDB SQL
over views named after the tables (used by the test-suite as an oracle).
"""
