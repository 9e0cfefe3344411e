"""Streams over a landing folder of several files give the batch answer,
and running again from the checkpoint adds nothing."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import kpis, timeline
from recoverlake.plans.context import load_silver
from recoverlake.streaming import feeds
from recoverlake.testing import spark_rows

FEEDS = ["payments", "ptps", "collection_activities"]


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    """One folder holding each feed as four files named <feed>-<n>.parquet."""
    root = tempfile.mkdtemp(prefix="recoverlake-landing-")
    os.makedirs(f"{root}/all")
    for t in FEEDS:
        spark.read.parquet(f"{odd_dir}/{t}.parquet").repartition(4).write.parquet(f"{root}/{t}")
        for i, f in enumerate(sorted(glob.glob(f"{root}/{t}/part-*.parquet"))):
            os.link(f, f"{root}/all/{t}-{i}.parquet")
    return f"{root}/all"


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    return load_silver(spark, odd_dir)


def _work():
    return tempfile.mkdtemp(prefix="recoverlake-stream-")


def test_bronze_exactly_once(spark, landing, odd_dir):
    w = _work()
    for _ in range(2):
        feeds.bronze_payments_stream(spark, landing, f"{w}/out", f"{w}/ck", file_glob="payments-*")
    got = spark_rows(spark.read.parquet(f"{w}/out").drop("_ingested_ts"))
    assert got == spark_rows(spark.read.parquet(f"{odd_dir}/payments.parquet"))


def test_monthly_cash_matches_batch(spark, landing, silver):
    w = _work()
    for _ in range(2):
        feeds.monthly_cash_stream(spark, landing, silver.keys, f"{w}/out", f"{w}/ck", file_glob="payments-*")
    assert spark_rows(feeds.read_monthly_cash(spark, f"{w}/out")) == spark_rows(kpis.monthly_payments(silver.payments))


def test_activity_dedup_and_hourly(spark, landing, odd_dir):
    w = _work()
    for _ in range(2):
        feeds.activity_dedup_stream(spark, landing, f"{w}/dedup", f"{w}/ck1", file_glob="collection_activities-*")
        feeds.agent_hourly_stream(spark, landing, f"{w}/hourly", f"{w}/ck2", file_glob="collection_activities-*")
    raw = spark.read.parquet(f"{odd_dir}/collection_activities.parquet")
    out = spark.read.parquet(f"{w}/dedup")
    assert out.count() == raw.select("activity_id").distinct().count()
    assert out.groupBy("activity_id").count().where("count > 1").count() == 0
    once = raw.where(F.col("agent_id").isNotNull()).dropDuplicates(["activity_id"])
    want = once.groupBy("agent_id", F.date_trunc("hour", "logged_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "promise_to_pay").alias("promises"))
    assert spark_rows(feeds.read_agent_hourly(spark, f"{w}/hourly")) == spark_rows(want)


def test_alerts_match_reconciliation(spark, landing, silver):
    w = _work()
    for _ in range(2):
        feeds.broken_promise_alert_stream(spark, landing, silver.keys, f"{w}/alerts", f"{w}/ck",
                                          ptp_glob="ptps-*", payment_glob="payments-*")
    alerts = feeds.read_alerts(spark, f"{w}/alerts")
    assert spark_rows(feeds.sent_alerts(spark, f"{w}/alerts")) == spark_rows(alerts)
    rec = timeline.ptp_payment_reconciliation(silver.ptps, silver.payments)
    want = rec.where(F.col("due") & ~F.col("honoured")).dropDuplicates(["ptp_id"])
    assert spark_rows(alerts.select("ptp_id", "paid_in_window")) == \
        spark_rows(want.select("ptp_id", "paid_in_window"))
    assert alerts.groupBy("ptp_id").count().where("count > 1").count() == 0
