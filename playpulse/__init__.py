"""Game-telemetry analytics on Spark.

Validates JSON game events from a broker topic, routes rejects to a dead-letter
table, computes event-time window metrics with exact distinct counts, keeps
revenue totals per player and serves reports over the stored tables.  Every
transform is a ``DataFrame -> DataFrame`` function that works on batch and
streaming input alike.
"""

__all__ = ["schemas"]
