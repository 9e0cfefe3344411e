"""Streaming queries over a folder of raw feed files: ``(spark, root) -> DataFrame``.

Each function streams the named feed files under ``root`` into a fresh
folder in the shared checkpoint area, runs the same stream a second time
from its checkpoint (a restart must neither lose nor repeat anything), and
returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoverlake.plans.context import load_silver
from recoverlake.session import fresh_work_dir
from recoverlake.streaming import feeds


def _clean_keys(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Clean account keys, written once so micro-batches read a small table."""
    path = f"{work}/clean_account_keys"
    load_silver(spark, root).keys.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def streaming_bronze_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment files landed in bronze exactly once across a restart."""
    work = fresh_work_dir(spark, "stream-bronze")
    for _ in range(2):
        feeds.bronze_payments_stream(spark, root, f"{work}/bronze_payments", f"{work}/_ckpt",
                                     file_glob="payments.parquet")
    return spark.read.parquet(f"{work}/bronze_payments")


def streaming_monthly_cash(spark: SparkSession, root: str) -> DataFrame:
    """Monthly clean payment totals kept current by a stream."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    work = fresh_work_dir(spark, "stream-cash")
    keys = _clean_keys(spark, root, work)
    for _ in range(2):
        feeds.monthly_cash_stream(spark, root, keys, f"{work}/monthly", f"{work}/_ckpt",
                                  file_glob="payments.parquet")
    return feeds.read_monthly_cash(spark, f"{work}/monthly")


def streaming_broken_promise_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for due, uncovered promises from promise and payment streams."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    work = fresh_work_dir(spark, "stream-alerts")
    keys = _clean_keys(spark, root, work)
    for _ in range(2):
        feeds.broken_promise_alert_stream(spark, root, keys, f"{work}/alerts", f"{work}/_ckpt",
                                          ptp_glob="ptps.parquet", payment_glob="payments.parquet")
    return feeds.read_alerts(spark, f"{work}/alerts")


def streaming_agent_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and promises per agent per logged hour from a stream."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    work = fresh_work_dir(spark, "stream-hourly")
    for _ in range(2):
        feeds.agent_hourly_stream(spark, root, f"{work}/hourly", f"{work}/_ckpt",
                                  file_glob="collection_activities.parquet")
    return feeds.read_agent_hourly(spark, f"{work}/hourly")


def streaming_activity_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each activity id passed through once from a re-sending feed."""
    work = fresh_work_dir(spark, "stream-dedup")
    for _ in range(2):
        feeds.activity_dedup_stream(spark, root, f"{work}/activities", f"{work}/_ckpt",
                                    file_glob="collection_activities.parquet")
    return spark.read.parquet(f"{work}/activities").select(
        "activity_id", "account_id", "agent_id", "activity_date", "channel", "outcome",
        "logged_ts", "notes")
