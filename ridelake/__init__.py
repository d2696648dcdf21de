"""ridelake: shared-bicycle trip analytics on Apache Spark.

The library turns raw CSV trip feeds from many bicycle-share companies into
one canonical trip table, reduces it to hourly facts, stores the facts, and
answers the usage questions built on them (who rides, when, where), all as
lazy DataFrame transformations that Catalyst plans and the cluster executes.

Layout:

* ``ridelake.sources``   -- reading the delivered tables, feed lines, CSV files,
  the Parquet fact store and JDBC databases.
* ``ridelake.functions`` -- Column -> Column helpers (CSV splitting, time and
  number parsing, calendar keys, rider classes).
* ``ridelake.operators`` -- DataFrame -> DataFrame operators (trip binding,
  hourly facts, reports, trip analytics, sketches, graph and model jobs).
* ``ridelake.plans``     -- end-to-end jobs over a folder of tables, each a
  function of ``(spark, tables_dir)``.
* ``ridelake.streaming`` -- Structured Streaming versions of the load.
"""

__version__ = "0.1.0"
