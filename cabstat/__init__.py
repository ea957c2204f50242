"""cabstat: batch and streaming analytics over metered taxi trip records, on Spark.

The package is organised the way a Spark job is:

* ``sources``   - reading the trip, zone and raw trip-line tables; CSV and file listings.
* ``functions`` - column expressions: trip durations, calendar keys, strict text parsing.
* ``operators`` - reusable DataFrame steps: zone lookups, frequency tables, rankings,
  per-group extremes and bounded-memory sketches.
* ``plans``     - the analyses themselves, each a function from DataFrames to a DataFrame.
* ``streaming`` - Structured Streaming versions of the ingest and running-count jobs.
* ``jobs``      - entry points taking ``(spark, tables_dir)``; they load the tables from a
  folder and run one analysis.

Every analysis is a lazy DataFrame built from built-in Spark operators, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans partial aggregation.
"""
