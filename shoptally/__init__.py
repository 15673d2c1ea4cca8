"""shoptally: product-event analytics on Spark.

Counts e-commerce product events (views, cart adds and purchases) per product
and event type, in batch over a landed topic or continuously with Structured
Streaming; stores the running counts as a restartable changelog; and derives
per-product summaries, JSON responses, audits and sampled time series from it.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own DataFrame and streaming APIs.
"""

from shoptally.schema import EVENT_TYPES, METRICS, METRIC_OF_TYPE, TOPIC

__all__ = ["EVENT_TYPES", "METRICS", "METRIC_OF_TYPE", "TOPIC"]
