"""tessera: Spark-native analytics for geotagged posts, movie ratings, taxi trips and log streams.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
Spark SQL expressions, so Catalyst can push filters into scans, prune columns and plan shuffles.
Named jobs live in :mod:`tessera.plans`; each takes ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
