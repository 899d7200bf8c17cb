"""cinelens: ratings, catalogue and side-table analytics as lazy Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can push filters and column pruning into the
scans and pick the physical joins.  Jobs in :mod:`cinelens.plans` read a folder
of Parquet tables and compose the operators; :mod:`cinelens.streaming` runs the
same aggregates incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
