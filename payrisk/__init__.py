"""payrisk: payment-transaction risk analytics on Spark.

Profiles transaction tables, builds model-ready features, derives proxy
risk labels from recency/frequency/monetary clusters, trains and compares
classifiers, and scores records in batch or as a stream.  Every operator is
a Spark DataFrame transformation; only bounded statistics reach the driver.
"""

__all__ = ["schema", "session"]
