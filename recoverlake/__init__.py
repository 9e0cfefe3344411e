"""recoverlake: Spark-native receivables and collections analytics.

Raw debtor, account, contact, promise-to-pay, payment and settlement feeds
land in a bronze layer, are cleansed into silver tables (amount checks,
keep-first deduplication, orphan rejection) and aggregated into gold KPIs.
Every step is a DataFrame operator, so the same code runs on a laptop and on
a cluster.
"""

__all__ = ["session"]
