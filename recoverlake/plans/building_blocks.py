"""Queries that expose single building blocks of the pipeline on real data.

Each takes ``(spark, root)`` like the other queries and applies one
primitive (a filter, a join, a rule, a format) to the raw or silver tables,
so the primitive can be inspected and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import (
    discount_band as band_of,
    debt_age_bucket as bucket_of,
    format_rand,
    month_key as month_of,
    nan_to_null,
    round_half_even as rint_round,
)
from recoverlake.operators import cleanse, kpis
from recoverlake.plans.context import load_raw, load_silver
from recoverlake.session import fresh_work_dir
from recoverlake.sources.raw import ORDER_COLS
from recoverlake.sources.sinks import write_csv_report

AS_OF = "2026-06-01"


def valid_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """The distinct clean account ids that child rows are checked against."""
    return load_silver(spark, root).keys.select(F.col("_key").alias("account_id"))


def filter_positive(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments whose amount is above zero (null and NaN fail)."""
    raw = load_raw(spark, root).plain("payments")
    return raw.where(cleanse.positive("amount"))


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    """Clean promises whose status is exactly 'kept' or 'broken'."""
    return load_silver(spark, root).ptps.where(F.col("status").isin("kept", "broken")).drop("_ingested_ts")


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Clean accounts projected to the leaderboard's inputs under report names."""
    acc = load_silver(spark, root).accounts
    return acc.select("account_id", F.col("assigned_agent").alias("agent"),
                      F.col("original_balance").alias("balance_at_placement"),
                      F.col("current_balance").alias("balance_now"))


def recovery_pct(spark: SparkSession, root: str) -> DataFrame:
    """Recovered fraction of each clean account, half-to-even to 4 places."""
    return load_silver(spark, root).accounts.select("account_id", "recovery_pct")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Raw accounts reduced to the first row per account id in input order
    (no balance check), all raw columns."""
    raw = load_raw(spark, root).accounts
    return cleanse.keep_first(raw).drop(*ORDER_COLS)


def silver_child(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows per child table through the one generic child cleanser."""
    raw = load_raw(spark, root)
    keys = load_silver(spark, root).keys
    ts = cleanse.run_timestamp()
    parts = [cleanse.silver_child(raw.get(t), t, keys, ts).select(F.lit(t).alias("table_name"))
             for t in ["collection_activities", "ptps", "payments", "settlements"]]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("clean_rows"))


def sort_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Recovery by bucket with its position in text order of the bucket."""
    table = kpis.recovery_by_debt_age_bucket(load_silver(spark, root).accounts)
    w = Window.partitionBy(F.lit(1)).orderBy("debt_age_bucket")
    return table.select(F.row_number().over(w).cast("int").alias("position"), "*")


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """The agent leaderboard with each agent's rank by amount recovered
    (ties by agent id). The window runs over one row per agent."""
    board = kpis.agent_performance_leaderboard(load_silver(spark, root).accounts)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("total_recovered"), F.asc("assigned_agent"))
    return board.select(F.row_number().over(w).cast("int").alias("position"), "*")


def ingest_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments stamped with one ingest time for the whole run."""
    raw = load_raw(spark, root).plain("payments")
    return raw.withColumn("_ingested_ts", cleanse.run_timestamp())


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    """Each clean account's recovery as a percentage rounded half-to-even to
    2 places, next to the unrounded ratio."""
    acc = load_silver(spark, root).accounts
    ratio = F.try_divide((F.col("original_balance") - F.col("current_balance")).cast("double"),
                         F.col("original_balance").cast("double"))
    return acc.select("account_id", ratio.alias("ratio"),
                      rint_round(ratio * F.lit(100.0), 2).alias("pct_2dp"))


def discount_band(spark: SparkSession, root: str) -> DataFrame:
    """Each clean settlement's discount band (null outside (0, 1])."""
    s = load_silver(spark, root).settlements
    return s.select("settlement_id", "discount_pct", band_of("discount_pct").alias("discount_band"))


def month_key(spark: SparkSession, root: str) -> DataFrame:
    """Each clean payment's calendar month as yyyy-MM."""
    p = load_silver(spark, root).payments
    return p.select("payment_id", "payment_date", month_of("payment_date").alias("month"))


def days_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from placement to the as-of date per clean account."""
    acc = load_silver(spark, root).accounts
    days = F.datediff(F.lit(AS_OF).cast("date"), "placement_date").cast("int")
    return acc.select("account_id", "placement_date", days.alias("days_overdue"),
                      bucket_of(days).alias("debt_age_bucket"))


def discounted_amount(spark: SparkSession, root: str) -> DataFrame:
    """original_balance * (1 - discount_pct), half-to-even to cents, per
    clean settlement."""
    s = load_silver(spark, root).settlements
    amount = rint_round(F.col("original_balance").cast("double") * (F.lit(1.0) - nan_to_null("discount_pct")), 2)
    return s.select("settlement_id", "original_balance", "discount_pct",
                    amount.cast("decimal(18,2)").alias("discounted_amount"))


def format_id(spark: SparkSession, root: str) -> DataFrame:
    """Account ids split into prefix and number and formatted back with the
    same zero padding (never truncated); ``round_trip`` says whether the
    formatted id equals the stored one."""
    raw = load_raw(spark, root).plain("accounts").where(F.col("account_id").isNotNull())
    prefix = F.regexp_extract("account_id", r"^([A-Za-z]*)", 1)
    digits = F.regexp_extract("account_id", r"(\d+)$", 1)
    number = F.when(digits != "", digits.cast("long"))
    width = F.length(digits)
    formatted = F.when(number.isNotNull(),
                       F.concat(prefix, F.when(F.length(number.cast("string")) >= width, number.cast("string"))
                                .otherwise(F.lpad(number.cast("string"), width, "0"))))
    return raw.select("account_id", prefix.alias("prefix"), number.alias("number"),
                      formatted.alias("formatted"),
                      F.coalesce(formatted == F.col("account_id"), F.lit(False)).alias("round_trip"))


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment dates as ISO text."""
    p = load_silver(spark, root).payments
    return p.select("payment_id", F.date_format("payment_date", "yyyy-MM-dd").alias("payment_date_text"))


def format_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per clean account, paid cash as rand text with thousands separators."""
    s = load_silver(spark, root)
    per = s.payments.groupBy("account_id").agg(kpis.money_sum("amount").alias("paid"))
    return per.select("account_id", "paid", format_rand("paid").alias("paid_text"))


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash written as a headed CSV report and read back as text."""
    s = load_silver(spark, root)
    path = fresh_work_dir(spark, "csv-report") + "/monthly_cash_collected"
    write_csv_report(kpis.monthly_cash_collected(s.payments, s.settlements), path)
    return spark.read.option("header", True).option("escape", '"').csv(path)
