"""Customer analytics on Spark.

Loads customer, paid-sales and free-of-charge tables, checks their quality, shapes them into
staging, intermediate and marts layers, segments customers into personas with k-means, and
analyses the metric points, alert rules, trace spans and operation logs that monitor the
pipeline. Every operator is a function over DataFrames; the ``jobs`` package wires them to
tables stored as Parquet in one folder.
"""

__version__ = "0.1.0"
