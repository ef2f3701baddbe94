"""Market-basket, seasonality and growth analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` handles I/O, and ``plans`` and ``streaming`` compose these into runnable jobs.
"""

__version__ = "0.1.0"
