"""Approximate aggregates with stated error bounds.

* distinct accounts per month: HyperLogLog++ (``approx_count_distinct``) at
  1% relative standard deviation; its partial sketches merge across
  partitions, so memory per group is fixed however many rows a month holds;
* balance quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  accuracy 10,000, i.e. rank error at most n / 10,000; returned values are
  actual balances;
* heavy contact accounts: per-account counts with map-side partial
  aggregation, kept when above a share of all rows. The counts are exact, so
  the share threshold separates heavy from light accounts without error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.functions.rules import month_key

KEY = "account_id"


def approx_accounts_contacted_monthly(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null accounts contacted per month."""
    return activities.groupBy(month_key("activity_date").alias("month")).agg(
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("accounts"))


def approx_balance_quantiles(accounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50, p75 and p90 of current balance per bucket."""
    a = accounts.where(F.col("debt_age_bucket").isNotNull() & F.col("current_balance").isNotNull())
    q = F.percentile_approx(F.col("current_balance").cast("double"),
                            [0.25, 0.5, 0.75, 0.9], accuracy)
    per = a.groupBy("debt_age_bucket").agg(q.alias("_q"))
    return per.select("debt_age_bucket", *[F.col("_q")[i].alias(n)
                                            for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def heavy_contact_accounts(activities: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all activity rows with an
    account id (repeated rows count), with their row counts."""
    a = activities.where(F.col(KEY).isNotNull())
    total = a.agg(F.count(F.lit(1))).scalar()
    per = a.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("attempts"))
    return per.where(F.col("attempts") >= total * F.lit(min_share))
