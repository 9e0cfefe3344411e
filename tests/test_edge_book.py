"""Hand-worked edge cases: missing values, NaN, duplicate keys in order,
null keys, band edges and months on one side only."""

from decimal import Decimal

import pytest

from recoverlake.operators import cleanse, kpis
from tests.helpers import D, raw_tables

NAN = float("nan")


@pytest.fixture(scope="module")
def book(spark):
    raw = raw_tables(
        spark,
        accounts=([
            ("A1", 0.0, 0.0, "31-60", "G1"),
            ("A1", 1000.0, 400.0, "31-60", "G1"),
            ("A1", 9000.0, 0.0, "365+", "G2"),
            ("A2", 1000.0, 968.75, "181-365", "G2"),
            ("A3", 1000.0, 1200.0, "365+", "G2"),
            ("A4", 500.0, None, "365+", "G3"),
            ("A5", -10.0, 0.0, "61-90", "G1"),
            ("A6", NAN, 0.0, "61-90", "G1"),
            ("A7", 200.0, 100.0, None, None),
            (None, 100.0, 50.0, "31-60", "G1"),
            (None, 300.0, 0.0, "31-60", "G1"),
        ], ["account_id", "original_balance", "current_balance", "debt_age_bucket", "assigned_agent"]),
        collection_activities=([("T1", "A1"), ("T1", "A1"), ("T2", "A5"), ("T3", "A99"), ("T4", None)],
                               ["activity_id", "account_id"]),
        ptps=([("P1", "A1", 100.0, "kept"), ("P2", "A2", 100.0, "kept"), ("P3", "A3", 100.0, "broken"),
               ("P4", "A1", 100.0, "pending"), ("P5", "A1", 0.0, "kept"), ("P6", "A99", 100.0, "broken"),
               ("P7", "A1", 100.0, None)], ["ptp_id", "account_id", "promised_amount", "status"]),
        payments=([("Y1", "A1", D(2024, 1, 31), 100.0), ("Y2", "A2", D(2024, 1, 1), 50.25),
                   ("Y3", "A1", D(2024, 2, 29), 10.0), ("Y4", "A1", D(2024, 2, 1), -5.0),
                   ("Y5", "A99", D(2024, 2, 1), 70.0), ("Y6", "A1", None, 7.0)],
                  ["payment_id", "account_id", "payment_date", "amount"]),
        settlements=([("E1", "A1", 1000.0, 700.0, 0.3, D(2024, 1, 15)),
                      ("E2", "A2", 1000.0, 500.0, 0.5, D(2024, 4, 1)),
                      ("E3", "A3", 1000.0, 300.0, 0.7, D(2024, 4, 30)),
                      ("E4", "A4", 500.0, 500.0, 0.0, D(2024, 4, 2)),
                      ("E5", "A7", 200.0, 0.0, 1.0, D(2024, 4, 3))],
                     ["settlement_id", "account_id", "original_balance", "settled_amount", "discount_pct",
                      "settlement_date"]),
    )
    return raw, cleanse.SilverTables.cleanse(raw)


def rows(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_clean_and_rejected_counts(book):
    raw, silver = book
    got = {r.table_name: (r.clean_rows, r.rejected_rows) for r in cleanse.reject_counts(raw, silver).collect()}
    assert got == {"accounts": (6, 5), "collection_activities": (3, 2), "ptps": (5, 2),
                   "payments": (4, 2), "settlements": (4, 1)}


def test_first_valid_row_wins_and_recovery(book):
    _, silver = book
    got = {r.account_id: r.recovery_pct for r in silver.accounts.collect()}
    assert got == {"A1": 0.6, "A2": 0.0312, "A3": -0.2, "A4": None, "A7": 0.5, None: 0.5}


def test_recovery_by_bucket(book):
    _, silver = book
    assert rows(kpis.recovery_by_debt_age_bucket(silver.accounts)) == [
        ("181-365", 1, 1000.0, 968.75, 3.12), ("31-60", 1, 1100.0, 450.0, 55.0),
        ("365+", 2, 1500.0, 1200.0, -20.0)]


def test_promise_status_and_rate(book):
    _, silver = book
    assert rows(kpis.ptp_status_summary(silver.ptps)) == [("broken", 1), ("kept", 2), ("pending", 1)]
    assert kpis.ptp_kept_rate(silver.ptps).first()[0] == 66.67


def test_leaderboard_order_and_null_current(book):
    _, silver = book
    assert rows(kpis.agent_performance_leaderboard(silver.accounts)) == [
        ("G1", 1, 650.0), ("G3", 1, 0.0), ("G2", 2, -168.75)]


def test_discount_bands_all_present(book):
    _, silver = book
    assert rows(kpis.settlement_discount_analysis(silver.settlements)) == [
        ("0-30%", 1, 1000.0, 700.0), ("30-50%", 1, 1000.0, 500.0), ("50-70%", 1, 1000.0, 300.0),
        ("70%+", 0, 0.0, 0.0)]


def test_monthly_cash_and_total(book):
    _, silver = book
    assert rows(kpis.monthly_cash_collected(silver.payments, silver.settlements)) == [
        ("2024-01", 150.25, 700.0, 850.25), ("2024-02", 10.0, 0.0, 10.0),
        ("2024-04", 0.0, 1300.0, 1300.0), (None, 7.0, 0.0, 7.0)]
    assert float(kpis.total_cash_collected(silver.payments, silver.settlements).first()[0]) == 2167.25


def test_quarantine_reasons_match_counts(book):
    raw, silver = book
    q = cleanse.quarantine(cleanse.rejected_rows(raw, silver.keys))
    got = sorted(((r.table_name, r.record_id, r.reason) for r in q.collect()), key=str)
    assert ("accounts", "A1", "bad_amount") in got and ("accounts", "A1", "duplicate_key") in got
    assert ("collection_activities", "T3", "orphan") in got
    assert ("ptps", "P5", "bad_amount") in got and ("ptps", "P6", "orphan") in got
    per_table = {}
    for t, _, _ in got:
        per_table[t] = per_table.get(t, 0) + 1
    assert per_table == {"accounts": 5, "collection_activities": 2, "ptps": 2, "payments": 2, "settlements": 1}


def test_kept_rate_zero_when_nothing_resolved(spark):
    empty = spark.createDataFrame([], "ptp_id string, status string")
    only_pending = spark.createDataFrame([("P1", "pending")], "ptp_id string, status string")
    assert kpis.ptp_kept_rate(empty).first()[0] == 0.0
    assert kpis.ptp_kept_rate(only_pending).first()[0] == 0.0


def test_bucket_edges(spark):
    from recoverlake.functions.rules import debt_age_bucket
    days = [-1, 30, 31, 60, 61, 90, 91, 180, 181, 365, 366, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(debt_age_bucket("d")).collect()]
    assert got == ["0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "91-180", "91-180",
                   "181-365", "181-365", "365+", None]


def test_rounding_matches_scaled_rint(spark):
    raw = raw_tables(spark, accounts=([("A1", 1000.0, 0.45)], ["account_id", "original_balance", "current_balance"]))
    assert cleanse.silver_accounts(raw.accounts, cleanse.run_timestamp()).first().recovery_pct == 0.9996


def test_top_agents_tie_at_boundary(spark):
    from pyspark.sql import functions as F
    acc = spark.createDataFrame(
        [(f"A{i}", f"G{i}", 100.0, 0.0) for i in range(1, 8)],
        "account_id string, assigned_agent string, original_balance double, current_balance double")
    acc = acc.select("account_id", "assigned_agent", F.col("original_balance").cast("decimal(18,2)").alias("original_balance"),
                     F.col("current_balance").cast("decimal(18,2)").alias("current_balance"))
    got = [(r.position, r.assigned_agent) for r in kpis.top_agents(acc, 5).collect()]
    assert got == [(1, "G1"), (2, "G2"), (3, "G3"), (4, "G4"), (5, "G5")]
