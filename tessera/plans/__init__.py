"""Named jobs over the workload tables. Each public ``posts_*``, ``ratings_*``, ``trips_*``,
``fares_*`` and ``logs_*`` function takes ``(spark, data_dir)`` and returns a DataFrame; the
table-level logic is in the lower-case helpers beside them, which take DataFrames."""
