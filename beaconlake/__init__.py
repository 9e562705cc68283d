"""beaconlake: clickstream analytics for a property marketplace on Apache Spark.

Raw tracking-pixel log lines become a 13-column events hub enriched with IP
locality; the hub feeds search-facet, listing-activity, referral and
reporting jobs. Every job is a composition of built-in Spark expressions,
joins, aggregations and windows, so Catalyst can push filters into the
Parquet scans, prune columns and keep whole-stage code generation intact.

Layout:

- ``functions``: column-expression builders (beacon fields, IPv4, times,
  base64 contexts, search facets, referral labels).
- ``sources``: readers and sinks for the raw log, the hub and dimensions,
  with append-only snapshot tables instead of overwrites.
- ``operators``: DataFrame -> DataFrame building blocks (range join,
  size-checked broadcasts, vocabulary lookup, top-k, exact percentiles,
  ordered pairs, graph algorithms).
- ``plans``: the batch jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
