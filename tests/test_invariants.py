"""Laws that hold whatever the data: counts add up, keys are unique, no
orphan survives, cash reconciles, results do not depend on partitioning,
and no plan falls back to Python UDFs or cartesian products."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import analytics, cleanse, kpis, timeline
from recoverlake.plans import jobs
from recoverlake.plans.context import load_raw, load_silver
from recoverlake.testing import spark_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    raw = load_raw(spark, odd_dir)
    return raw, cleanse.SilverTables.cleanse(raw)


def test_clean_plus_rejected_is_input(tables):
    raw, silver = tables
    for r in cleanse.reject_counts(raw, silver).collect():
        assert r.clean_rows + r.rejected_rows == raw.get(r.table_name).count()


def test_quarantine_rows_equal_rejected(tables):
    raw, silver = tables
    q = cleanse.quarantine(cleanse.rejected_rows(raw, silver.keys)).groupBy("table_name").count()
    rejected = {r.table_name: r.rejected_rows for r in cleanse.reject_counts(raw, silver).collect()}
    assert {r.table_name: r["count"] for r in q.collect()} == rejected


def test_clean_accounts_unique_and_from_input(tables):
    raw, silver = tables
    acc = silver.accounts
    assert acc.count() == acc.select("account_id").distinct().count() + 0
    assert acc.groupBy("account_id").count().where("count > 1").count() == 0


def test_no_orphan_survives(tables):
    _, silver = tables
    for t in ["collection_activities", "ptps", "payments", "settlements"]:
        assert cleanse.matches_key(silver.get(t), silver.keys, "left_anti").count() == 0


def test_cash_reconciles(tables):
    _, silver = tables
    total = kpis.total_cash_collected(silver.payments, silver.settlements).first()[0]
    wf = analytics.account_cash_waterfall(silver.accounts, silver.payments, silver.settlements)
    s = wf.agg(F.sum(F.col("paid") + F.col("settled"))).first()[0]
    assert s == total


def test_channel_attribution_covers_dated_payments(tables):
    _, silver = tables
    lc = timeline.last_contact_before_payment(silver.payments, silver.activities)
    attributed = timeline.channel_payment_attribution(lc).agg(F.sum("payments")).first()[0]
    assert attributed == silver.payments.where(F.col("payment_date").isNotNull()).count()


def test_results_independent_of_splits_and_shuffle_width(spark, odd_dir):
    names = ["silver_accounts", "recovery_by_debt_age_bucket", "account_360", "contact_frequency_breach",
             "ptp_payment_reconciliation", "last_contact_before_payment"]

    def run():
        out = {}
        for n in names:
            df = getattr(jobs, n)(spark, odd_dir)
            out[n] = spark_rows(df.drop(*[c for c in df.columns if c == "_ingested_ts"]))
        return out

    before = run()
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        after = run()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert before == after


def test_keep_first_across_files(spark, odd_dir):
    """Repeated account ids spread over several files: the row of the file
    that sorts first wins, then the earliest row in it."""
    acc = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    folder = tempfile.mkdtemp(prefix="recoverlake-split-")
    n = acc.count()
    parts = acc.withColumn("_i", F.monotonically_increasing_id()).coalesce(1)
    ordered = parts.orderBy("_i").collect()
    chunk = n // 3 + 1
    schema = acc.schema
    for k in range(3):
        rows = [tuple(r)[:-1] for r in ordered[k * chunk:(k + 1) * chunk]]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part-{k}")
    from recoverlake.sources.raw import read_parquet_table
    split = read_parquet_table(spark, f"{folder}/part-*")
    whole = read_parquet_table(spark, f"{odd_dir}/accounts.parquet")
    ts = cleanse.run_timestamp()
    a = spark_rows(cleanse.silver_accounts(split, ts).drop("_ingested_ts"))
    b = spark_rows(cleanse.silver_accounts(whole, ts).drop("_ingested_ts"))
    assert a == b
    assert os.path.isdir(folder)


@pytest.mark.parametrize("name", ["monthly_payments", "debtor_exposure", "ptp_payment_reconciliation",
                                  "contact_frequency_breach", "last_contact_before_payment",
                                  "broken_promise_followup", "placement_cohort_liquidation",
                                  "most_contacted_accounts", "cash_by_agent", "cash_forecast",
                                  "account_status_distribution", "ptp_kept_propensity",
                                  "approx_heavy_contact_accounts"])
def test_plans_stay_native(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} uses {bad}"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_amount_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(load_silver(spark, sf_small).payments)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.0)" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(kpis.recovery_by_debt_age_bucket(load_silver(spark, sf_small).accounts))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "accounts" in line][0]
    for unused in ["original_creditor", "status", "assigned_agent", "placement_date"]:
        assert unused not in scan


def test_rollups_hash_aggregate_and_keep_first_limits_before_shuffle(spark, sf_small):
    s = cleanse.SilverTables.cleanse(load_raw(spark, sf_small))
    rollup = _plan(analytics.account_facts(s.accounts, s.activities, s.ptps, s.payments, s.settlements))
    assert "SortAggregate" not in rollup
    keep_first = _plan(s.accounts)
    assert "WindowGroupLimit" in keep_first and "Partial" in keep_first
