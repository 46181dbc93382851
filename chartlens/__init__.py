"""Music-chart and audience analytics on PySpark.

``functions`` provides column expressions and ``core`` provides scalable, generic transformations. ``sources`` reads
and writes tables, ``operators`` holds the business logic and ``learning`` the models. ``plans`` and ``streaming``
compose these into jobs that take a Spark session and a data directory.
"""

__version__ = "0.1.0"
