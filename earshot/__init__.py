"""earshot: listening-history analytics on Spark.

Play events arrive as JSON messages (from a topic or a folder of exported
files). earshot decodes them, keeps per-listener totals of time played per
track, per artist and overall, ranks each listener's favourites, enriches
them from catalog tables and publishes serving tables and nested reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch jobs and Structured
Streaming and scales with the cluster.
"""

__all__ = ["schemas", "session"]
