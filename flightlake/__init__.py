"""Spark-native jobs for a flight-operations data lake.

The package curates raw flight files and airline registries into partitioned
tables, discovers and enriches airport codes, and publishes the route and hub
reports, all as DataFrame / Spark SQL / Structured Streaming code.

Layout:

* ``functions``  - column expressions (codes, period keys, JSON answers)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``sources``    - reading and writing the lake's folders and catalog
* ``plans``      - end-to-end jobs and reports built from operators
* ``streaming``  - the same work driven by files as they land
* ``jobs``       - one ``(spark, tables_dir)`` entry point per job
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
