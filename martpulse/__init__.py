"""martpulse: real-time shop analytics on Spark.

Daily active devices, order revenue, coupon-abuse alerts and a searchable
sale-detail table, computed from app logs and shop-database change streams.

Layout:

* ``sources``   -- declared schemas, table and stream readers, idempotent sinks
* ``functions`` -- column expressions shared by the operators (time buckets,
  value parsing, masking, tokenizing)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks
* ``plans``     -- named queries of ``(spark, data_dir)`` over the input tables
* ``streaming`` -- Structured Streaming jobs that keep the result tables
"""

__version__ = "0.1.0"
