"""Gold KPIs over silver tables.

Each KPI is a pruned scan, a partial aggregate, one exchange on the group key
and a final aggregate; only the small result is ever sorted. Money sums are
exact decimals, so any partitioning gives the same totals, and averages of
4-place fractions are taken over integer basis points for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import (
    DISCOUNT_BANDS,
    MONEY_SUM,
    discount_band,
    month_key,
    round_half_even,
)


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a small aggregated result (a few rows per bucket, status, band,
    month or agent) in one partition: a single-partition exchange and a
    local sort, without the sampling pass a global range sort runs."""
    return df.repartition(1).sortWithinPartitions(*order)


def money_sum(c) -> Column:
    """Sum of a money column as decimal(28,2); 0 when every value is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def avg_fraction_pct(c: str = "recovery_pct") -> Column:
    """Mean of a 4-place fraction as a percentage to 2 places, half-to-even.

    The fraction is turned into integer basis points before averaging, so the
    sum is exact and independent of partitioning; mean(bp)/100 rounded to 2
    places equals rint(mean(bp)) / 100. Null when no value is present.
    """
    bp = F.rint(F.col(c) * F.lit(10000.0)).cast("long")
    return F.rint(F.avg(bp)) / F.lit(100.0)


def recovery_by_debt_age_bucket(accounts: DataFrame) -> DataFrame:
    """Per stored bucket: clean accounts, balance totals, unweighted average
    recovery percentage. Null buckets are dropped; rows sort by bucket text."""
    return (accounts.where(F.col("debt_age_bucket").isNotNull())
            .groupBy("debt_age_bucket")
            .agg(F.count("account_id").cast("bigint").alias("accounts"),
                 money_sum("original_balance").alias("total_original_balance"),
                 money_sum("current_balance").alias("total_current_balance"),
                 avg_fraction_pct().alias("avg_recovery_pct"))
            .transform(sorted_small, "debt_age_bucket"))


def ptp_status_summary(ptps: DataFrame) -> DataFrame:
    """Rows per exact, non-null promise status."""
    return (ptps.where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .transform(sorted_small, "status"))


def kept_rate(kept: Column, broken: Column, empty_value=0.0) -> Column:
    """kept / (kept + broken) * 100, half-to-even to 2 places."""
    total = kept + broken
    rate = round_half_even(kept.cast("double") / total.cast("double") * F.lit(100.0), 2)
    return F.when(total > 0, rate).otherwise(F.lit(empty_value).cast("double"))


def ptp_kept_rate(ptps: DataFrame) -> DataFrame:
    """One row: share of resolved promises that were kept; 0.0 when none."""
    agg = ptps.agg(F.count_if(F.col("status") == "kept").alias("k"),
                   F.count_if(F.col("status") == "broken").alias("b"))
    return agg.select(kept_rate(F.col("k"), F.col("b")).alias("ptp_kept_rate"))


def agent_performance_leaderboard(accounts: DataFrame) -> DataFrame:
    """Per assigned agent: clean accounts and balance recovered (per-row
    original minus current, skipping rows without a current balance)."""
    return (accounts.where(F.col("assigned_agent").isNotNull())
            .groupBy("assigned_agent")
            .agg(F.count("account_id").cast("bigint").alias("accounts_managed"),
                 money_sum(F.col("original_balance") - F.col("current_balance")).alias("total_recovered"))
            .transform(sorted_small, F.desc("total_recovered"), F.asc("assigned_agent")))


def top_agents(accounts: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` leaderboard rows with their position; ties settle by agent id.

    ``orderBy().limit()`` plans as a take-ordered (per-partition top-k, then a
    merge of k rows per partition), never a global sort.
    """
    board = agent_performance_leaderboard(accounts).limit(k)
    rows = board.withColumn("_one", F.lit(1))
    w = F.row_number().over(Window.partitionBy("_one")
                            .orderBy(F.desc("total_recovered"), F.asc("assigned_agent")))
    return rows.select(w.cast("int").alias("position"), "assigned_agent", "accounts_managed",
                       "total_recovered")


def band_frame(spark: SparkSession) -> DataFrame:
    """The four discount bands with their sort position (a fixed 4-row table)."""
    return spark.createDataFrame([(i, label) for i, (_, _, label) in enumerate(DISCOUNT_BANDS)],
                                 "_band_pos int, discount_band string")


def settlement_discount_analysis(settlements: DataFrame) -> DataFrame:
    """Per discount band: settlements, original total, settled total. All four
    bands always appear; discounts outside (0, 1] belong to none."""
    spark = settlements.sparkSession
    agg = (settlements.withColumn("discount_band", discount_band("discount_pct"))
           .where(F.col("discount_band").isNotNull())
           .groupBy("discount_band")
           .agg(F.count("settlement_id").alias("settlements"),
                money_sum("original_balance").alias("total_original"),
                money_sum("settled_amount").alias("total_settled")))
    bands = F.broadcast(band_frame(spark))
    return (bands.join(agg, "discount_band", "left")
            .select("discount_band",
                    F.coalesce("settlements", F.lit(0)).cast("bigint").alias("settlements"),
                    F.coalesce("total_original", F.lit(0)).cast(MONEY_SUM).alias("total_original"),
                    F.coalesce("total_settled", F.lit(0)).cast(MONEY_SUM).alias("total_settled"),
                    "_band_pos")
            .transform(sorted_small, "_band_pos").drop("_band_pos"))


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Payment total per calendar month; a null date forms the null month."""
    return (payments.groupBy(month_key("payment_date").alias("month"))
            .agg(money_sum("amount").alias("payments_collected")))


def monthly_settlements(settlements: DataFrame) -> DataFrame:
    """Settled total per calendar month, banded or not."""
    return (settlements.groupBy(month_key("settlement_date").alias("month"))
            .agg(money_sum("settled_amount").alias("settlements_collected")))


def monthly_cash_collected(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Both monthly totals side by side with their sum; a side without the
    month gives 0 and the null month matches the null month.

    Both inputs are aggregated to one row per month before the full outer
    join, so the join only ever sees a few hundred rows.
    """
    p = monthly_payments(payments).withColumnRenamed("month", "_pm")
    s = monthly_settlements(settlements).withColumnRenamed("month", "_sm")
    j = p.join(s, p["_pm"].eqNullSafe(s["_sm"]), "full_outer")
    pc = F.coalesce("payments_collected", F.lit(0)).cast(MONEY_SUM)
    sc = F.coalesce("settlements_collected", F.lit(0)).cast(MONEY_SUM)
    return (j.select(F.coalesce("_pm", "_sm").alias("month"),
                     pc.alias("payments_collected"), sc.alias("settlements_collected"),
                     (pc + sc).cast(MONEY_SUM).alias("total_cash_collected"))
            .transform(sorted_small, F.asc_nulls_last("month")))


def total_cash_collected(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row: all clean payment amounts plus all clean settled amounts."""
    p = payments.select(F.col("amount").alias("_v"))
    s = settlements.select(F.col("settled_amount").alias("_v"))
    return p.unionByName(s).agg(money_sum("_v").alias("total_cash_collected"))
