"""Hand-worked cases for the dashboard cube, month-end balances, account versions and promise conversion."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import book, cleanse, timeline
from recoverlake.operators.models import recoverable_book_estimate
from recoverlake.plans.context import load_silver
from tests.helpers import D, raw_tables


def rows(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def test_cube_keeps_missing_values_apart_from_totals(spark):
    raw = raw_tables(
        spark,
        debtors=([("D1", " Gauteng "), ("D2", "gauteng"), ("D2", "gauteng")], ["debtor_id", "region"]),
        accounts=([("A1", "D1", 100.0, None, D(2024, 1, 1)), (None, "D2", 50.0, "365+", D(2024, 2, 1))],
                  ["account_id", "debtor_id", "original_balance", "debt_age_bucket", "placement_date"]),
        ptps=([("P1", None, 5.0, "kept", D(2024, 2, 3)), ("P2", "A1", 5.0, "Kept", None)],
              ["ptp_id", "account_id", "promised_amount", "status", "created_date"]),
        payments=([("Y1", "A1", 7.5, D(2024, 2, 1)), ("Y1", "A1", 7.5, D(2024, 2, 1))], ["payment_id", "account_id", "amount", "payment_date"]))
    s = cleanse.SilverTables.cleanse(raw)
    cube = book.collections_dashboard_cube(s.accounts, s.activities, s.ptps, s.payments, s.settlements, raw.debtors)
    assert rows(cube.where("not by_month and not by_region and not by_bucket")) == [
        (False, False, False, None, None, None, 150.0, 0, 2, 1, 15.0)]
    assert rows(cube.where("by_bucket and not by_month and not by_region").select("debt_age_bucket", "placed", "promises", "cash")) == [
        ("365+", 50.0, 1, 0.0), (None, 100.0, 1, 15.0)]
    assert rows(cube.where("by_month and by_region and by_bucket").select("month", "region", "debt_age_bucket", "promises", "cash")) == [
        ("2024-01", "gauteng", None, 0, 0.0), ("2024-02", "gauteng", "365+", 1, 0.0), ("2024-02", "gauteng", None, 0, 15.0),
        (None, "gauteng", None, 1, 0.0)]
    totals = cube.groupBy("by_month", "by_region", "by_bucket").agg(F.sum("cash").alias("cash"), F.sum("placed").alias("placed"))
    assert {(float(r["cash"]), float(r["placed"])) for r in totals.collect()} == {(15.0, 150.0)} and totals.count() == 8


def test_month_end_balances_follow_payments_and_settlements(spark):
    accounts = spark.createDataFrame(
        [("A1", 100, D(2024, 1, 31)), ("A2", 80, D(2024, 2, 1)), (None, 10, D(2023, 1, 1)), ("A3", 5, None)],
        "account_id string, original_balance int, placement_date date").withColumn("original_balance", F.col("original_balance").cast("decimal(18,2)"))
    payments = spark.createDataFrame(
        [("A1", 30, D(2024, 1, 2)), ("A1", 90, D(2024, 3, 31)), (None, 4, D(2024, 2, 10)), ("A2", 1, None)],
        "account_id string, amount int, payment_date date").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    settlements = spark.createDataFrame([("A2", D(2024, 3, 1)), ("A2", D(2024, 4, 1))], "account_id string, settlement_date date")
    got = rows(book.aged_book_month_end(accounts, payments, settlements, D(2024, 1, 31), D(2024, 4, 30)))
    assert got == sorted([
        ("2024-01", "0-30", 1, 70.0), ("2024-01", "365+", 1, 10.0), ("2024-02", "0-30", 2, 150.0), ("2024-02", "365+", 1, 6.0),
        ("2024-03", "365+", 1, 6.0), ("2024-04", "365+", 1, 6.0)], key=str)


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_a_value_that_returns_is_a_new_version(spark, stretch):
    nan = float("nan")
    sent = [("A1", 10.0, 9.0, "active"), ("A2", 5.0, nan, None), ("A1", 10.0, 9.0, "active"), ("A1", 0.0, 1.0, "active"), ("A1", 10.0, 4.0, "legal"),
            ("A2", 5.0, None, None), (None, 10.0, 9.0, "active"), ("A1", 10.0, 9.0, "active"), ("A1", 10.0, 9.0, "active"), ("A2", 5.0, 2.0, None)]
    raw = raw_tables(spark, accounts=(sent, ["account_id", "original_balance", "current_balance", "status"]))
    numbered = raw.accounts.orderBy("_src_row").coalesce(1).withColumn("_src_row", F.monotonically_increasing_id())
    found = book.account_version_history(numbered, stretch).drop("assigned_agent", "original_balance")
    assert rows(found) == sorted([
        ("A1", 1, 9.0, "active", None, False), ("A1", 2, 4.0, "legal", -5.0, False), ("A1", 3, 9.0, "active", 5.0, True),
        ("A2", 1, None, None, None, False), ("A2", 2, 2.0, None, None, True)], key=str)


def test_promises_are_credited_to_the_contact_that_obtained_them(spark):
    stamp = lambda day, hour: dt.datetime(2024, 1, day, hour)
    activities = spark.createDataFrame(
        [("T1", "A1", "G1", D(2024, 1, 2), " SMS ", "promise_to_pay", stamp(2, 8)), ("T2", "A1", "G2", D(2024, 1, 2), "call", "promise_to_pay", stamp(2, 9)),
         ("T3", "A1", "G3", D(2024, 1, 3), "call", "dispute", stamp(3, 9)), ("T4", None, "G1", D(2024, 1, 1), "", "promise_to_pay", stamp(1, 1))],
        "activity_id string, account_id string, agent_id string, activity_date date, channel string, outcome string, logged_ts timestamp")
    promises = spark.createDataFrame(
        [("P1", "A1", D(2024, 1, 3), 50), ("P1", "A1", D(2024, 1, 3), 50), ("P2", "A1", D(2024, 1, 1), 40), ("P3", None, D(2024, 1, 1), 30), ("P4", None, None, 20)],
        "ptp_id string, account_id string, created_date date, promised_amount int").withColumn("promised_amount", F.col("promised_amount").cast("decimal(18,2)"))
    payments = spark.createDataFrame([("Y1", "A1", D(2024, 1, 9), 60)], "payment_id string, account_id string, payment_date date, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    assert rows(timeline.promise_to_cash_conversion(promises, activities, payments)) == sorted([
        ("G2", "call", 1, 50.0, 20.0, 40.0), ("G1", None, 1, 30.0, 0.0, 0.0), (None, None, 2, 60.0, 40.0, 66.67)], key=str)


def test_conversion_spreads_all_allocated_cash(spark, odd_dir):
    s = load_silver(spark, odd_dir)
    found = timeline.promise_to_cash_conversion(s.ptps, s.activities, s.payments)
    allocated = timeline.payment_allocation_to_promises(s.ptps, s.payments).agg(F.sum("allocated")).first()[0]
    assert found.agg(F.sum("cash")).first()[0] == allocated
    assert found.agg(F.sum("promises")).first()[0] == s.ptps.select("ptp_id").distinct().count()


def test_estimate_ranks_accounts_and_uses_nothing_later(spark, sf_mid):
    s = load_silver(spark, sf_mid)
    accounts, payments = s.accounts.checkpoint(), s.payments.checkpoint()
    found = recoverable_book_estimate(accounts, payments).checkpoint()
    assert found.count() == accounts.count() and found.where("expected_cash < 0 or backtest_cash < 0 or expected_cash is null").isEmpty()
    actual = payments.where("payment_date >= '2026-03-01' and payment_date < '2026-06-01'").groupBy("account_id").agg(
        F.sum("amount").cast("double").alias("paid"))
    tested = found.where("backtest_cash is not null").join(actual, "account_id", "left").na.fill(0.0, ["paid"]).toPandas()
    best = tested.sort_values(["backtest_cash", "account_id"], ascending=[False, True]).head(len(tested) // 5)
    assert best["paid"].sum() >= tested["paid"].sum() / 3
    assert 0.4 <= tested["backtest_cash"].sum() / tested["paid"].sum() <= 2.5
    # other payments from March on change no estimate made for March
    changed = payments.withColumn("amount", F.when(F.col("payment_date") >= "2026-03-01", F.col("amount") * 50).otherwise(F.col("amount")).cast("decimal(18,2)"))
    changed_accounts = accounts.withColumns({"status": F.lit("settled"), "current_balance": F.lit(0).cast("decimal(18,2)")})
    again = recoverable_book_estimate(changed_accounts, changed).select("account_id", F.col("backtest_cash").alias("again"))
    assert found.join(again, "account_id").where("abs(backtest_cash - again) > 1e-6").isEmpty()
