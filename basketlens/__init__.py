"""basketlens: retail analytics, data-quality checks and file I/O on Apache Spark.

Functions take and return DataFrames and build lazy plans from Spark's own
operators; readers, sinks and the batch and streaming jobs are the only
parts that start Spark jobs.
"""

__version__ = "0.1.0"
