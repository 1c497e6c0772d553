"""carelens: health-insurance market analytics on Apache Spark.

The package is organised by role:

* ``carelens.sources`` reads raw exports and stored tables and writes results (sinks).
* ``carelens.functions`` builds column expressions: text cleaning, category matching,
  JSON properties, UTC time buckets, distances and labels.
* ``carelens.operators`` are ``DataFrame -> DataFrame`` building blocks: filters,
  latest-version selection, grouped measures, windows, reshaping and domain completion.
* ``carelens.plans`` are the named analyses. Each takes ``(spark, root)``, where ``root``
  is a folder holding one ``<table>.parquet`` per input table, and returns a DataFrame.
* ``carelens.streaming`` holds the Structured Streaming jobs over the event and rate feeds.

Everything runs as Spark SQL expressions planned by Catalyst; no operator brings table
rows to the driver.
"""

__version__ = "0.1.0"
