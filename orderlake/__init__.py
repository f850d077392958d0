"""orderlake: a Spark-native lakehouse for shop order data.

Order snapshots and change events land in bronze, are conformed into typed
silver rows, aggregated into per-product gold statistics, gated by
declarative quality rules, and feed a demand model that scores requests in
batch or on a stream.  Every job is a DataFrame plan; nothing is collected
to the driver beyond single metric rows.
"""

__version__ = "0.1.0"
