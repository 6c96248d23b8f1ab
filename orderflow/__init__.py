"""orderflow: order, payment and analytics jobs for commerce event data on Spark.

Every job is a function from DataFrames to DataFrames, written with the
DataFrame API so Catalyst can push filters into the Parquet scans, prune
columns, and plan partial aggregation.  Batch and streaming inputs share the
same functions wherever Spark allows it.

Packages:

* ``orderflow.sources``   -- table and event-log readers, the JSON event codec.
* ``orderflow.functions`` -- column expressions (ids, money, JSON options).
* ``orderflow.operators`` -- orders, payments, analytics, audits, maintenance.
* ``orderflow.streaming`` -- Structured Streaming jobs with checkpointed state.
* ``orderflow.plans``     -- ready-made jobs that read a folder of tables.
"""

__version__ = "0.1.0"
