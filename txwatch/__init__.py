"""txwatch: anomaly detection and monitoring for payment-card transactions on Spark.

The library is a set of DataFrame-to-DataFrame functions. Batch rules run on a
landed transaction table, streaming rules on a message topic or a replayed
table, and monitoring queries summarise both. Every function leaves the
physical plan to Catalyst: rules are filters, windows, aggregates and joins,
and only the keyed streaming state leaves the JVM.
"""

from txwatch import schemas

__all__ = ["schemas"]
