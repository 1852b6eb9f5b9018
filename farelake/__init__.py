"""farelake: airfare-history analytics on Apache Spark.

Archived fare-search responses are normalised into one offers table, kept as a
deduplicated daily history in partitioned Parquet, and answered with price
reports, a data-quality audit and collection telemetry.  Every job is a lazy
DataFrame plan; only final verdicts or written files leave the cluster.
"""

__all__ = ["schemas"]
