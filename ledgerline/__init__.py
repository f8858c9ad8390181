"""Spark-native analytics for sales and operations data.

Layers:

* ``functions``   -- Column helpers for dialect-sensitive semantics (case folding,
  US week numbers, clock-time parsing, calendar names).
* ``operators``   -- reusable DataFrame -> DataFrame analytics (rankings, running and
  rolling statistics, period change, outliers, streaks, pivots, graph reachability).
* ``maintenance`` -- bulk table changes and data-quality audits (append, upsert,
  cascades, surrogate keys, typed migrations, allocation of scarce items).
* ``sources``     -- Parquet tables and typed CSV loading with rejected-line capture.
* ``plans``       -- report packs per business domain, each a set of jobs
  ``job(spark, root) -> DataFrame`` over the tables found under ``root``.
* ``streaming``   -- incremental jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "maintenance", "sources", "plans", "streaming"]
