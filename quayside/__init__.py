"""quayside: Spark-native operators for moving database snapshots, message
streams and polled APIs into analytical tables.

Every operator is a plain function over DataFrames that composes with
``DataFrame.transform``.  The ``plans`` package composes them into the
customer feed (mean income by age) and the weather feed (polled
observations, stored and exported).
"""

__all__ = ["session"]
