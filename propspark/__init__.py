"""propspark: purchase-propensity recommendations as Spark DataFrame jobs.

The package turns a table of user-product interaction events and a product
catalog into model features, a logistic purchase model, scored snapshots,
ranked and filtered recommendations, quality and drift monitoring, and
request-log analytics, both in batch and as Structured Streaming jobs.

Layout:
  sources/    typed readers of the raw tables and the sinks that store results
  functions/  reusable column expressions (validity rules, scoring, statistics)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs that read a folder of tables and return a frame
  streaming/  Structured Streaming versions of the request-log jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
