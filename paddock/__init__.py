"""paddock: farm weather-station and soil-probe analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` transformation built from
Spark's own column functions, so Catalyst can push filters into the Parquet
scans, prune columns and pick join strategies.  Entity keys (probe, station,
site) are columns, never loop variables: one plan serves any number of them.

Sub-packages:

* ``sources``   -- declared-schema table readers, CSV readers and writers.
* ``functions`` -- column expressions: time keys, cleaning masks, physics.
* ``operators`` -- reusable table operators: ordered lag, runs, fills.
* ``plans``     -- the end-to-end jobs, one ``(spark, base_dir)`` entry each.
* ``streaming`` -- Structured Streaming and incremental (upsert) jobs.
"""

__version__ = "0.1.0"
