"""Queries without a SQL statement, checked against plain-Python versions
on small hand-made inputs (including odd rows)."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from recoverlake.operators import checks, timeline
from tests.helpers import D


def _alloc_bruteforce(promises, payments):
    """FIFO allocation to promises already made, one account: lists of (id, date, amount)."""
    out = {}
    pr = sorted(promises, key=lambda r: (r[1] is None, r[1] or D(1, 1, 1), r[0]))
    pa = sorted(payments, key=lambda r: (r[1] is None, r[1] or D(1, 1, 1), r[0]))
    left = [[p[0], Decimal(str(p[2]))] for p in pr]
    made = [p[1] or D(9999, 12, 31) for p in pr]
    i = 0
    for pid, day, amt in pa:
        amt = Decimal(str(amt))
        while amt > 0 and i < len(left) and made[i] <= (day or D(9999, 12, 31)):
            take = min(amt, left[i][1])
            out[(left[i][0], pid)] = out.get((left[i][0], pid), Decimal(0)) + take
            left[i][1] -= take
            amt -= take
            if left[i][1] == 0:
                i += 1
    return out


def test_payment_allocation_matches_fifo(spark):
    ptps = [("P1", "A", D(2024, 1, 1), 100.0), ("P2", "A", D(2024, 1, 5), 50.0),
            ("P3", "A", D(2024, 2, 1), 80.0), ("P3", "A", D(2024, 2, 1), 80.0),
            ("Q1", "B", D(2024, 1, 1), 10.0), ("N1", None, D(2024, 1, 1), 5.0)]
    pays = [("Y1", "A", D(2024, 1, 2), 30.0), ("Y2", "A", D(2024, 1, 3), 100.0),
            ("Y3", "A", D(2024, 3, 1), 500.0), ("Y3", "A", D(2024, 3, 1), 500.0),
            ("Z1", "B", D(2024, 1, 2), 4.0), ("Z2", "B", None, 4.0), ("M1", None, D(2024, 1, 1), 9.0)]
    p = spark.createDataFrame(ptps, "ptp_id string, account_id string, created_date date, promised_amount double") \
        .withColumn("promised_amount", F.col("promised_amount").cast("decimal(18,2)"))
    y = spark.createDataFrame(pays, "payment_id string, account_id string, payment_date date, amount double") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {(r.ptp_id, r.payment_id): r.allocated for r in timeline.payment_allocation_to_promises(p, y).collect()}
    want = {}
    for acct in ["A", "B", None]:
        pp = list({r[0]: (r[0], r[2], r[3]) for r in ptps if r[1] == acct}.values())
        yy = list({r[0]: (r[0], r[2], r[3]) for r in pays if r[1] == acct}.values())
        want.update(_alloc_bruteforce(pp, yy))
    assert got == want


def test_payment_settles_no_later_promise(spark):
    p = spark.sql("SELECT 'P1' ptp_id, 'A' account_id, DATE'2024-01-10' created_date, 100.00BD promised_amount "
                  "UNION ALL SELECT 'P2', 'A', DATE'2025-02-01', 50.00BD")
    y = spark.sql("SELECT 'Y1' payment_id, 'A' account_id, DATE'2024-01-15' payment_date, 130.00BD amount "
                  "UNION ALL SELECT 'Y2', 'A', DATE'2025-02-01', 20.00BD")
    got = {(r.ptp_id, r.payment_id, float(r.allocated)) for r in timeline.payment_allocation_to_promises(p, y).collect()}
    assert got == {("P1", "Y1", 100.0), ("P2", "Y2", 20.0)}


def test_data_quality_profile_matches_python(spark):
    rows = [("a", 1.5, D(2024, 1, 2), 3), ("b", float("nan"), None, 3), ("a", None, D(2023, 5, 1), None),
            (None, -2.25, D(2024, 1, 2), 7), ("Z", 1.5, None, 1)]
    df = spark.createDataFrame(rows, "s string, x double, d date, n int")
    got = {r.column_name: r for r in checks.data_quality_profile({"t": df}).collect()}
    assert got["s"].nulls == 1 and got["s"].distinct_values == 3
    assert (got["s"].min_value, got["s"].max_value) == ("Z", "b")
    assert got["x"].nans == 1 and got["x"].nulls == 1 and got["x"].distinct_values == 3
    assert (got["x"].min_value, got["x"].max_value) == ("-2.25", "1.5")
    assert (got["d"].min_value, got["d"].max_value) == ("2023-05-01", "2024-01-02")
    assert got["n"].distinct_values == 3 and got["n"].min_value == "1" and got["n"].max_value == "7"
    assert all(r.rows == 5 for r in got.values())


def test_contact_breach_matches_python(spark):
    days = [D(2024, 1, d) for d in [1, 2, 2, 3, 8, 9, 20]]
    rows = [(f"T{i}", "A", d) for i, d in enumerate(days)] + [("T0", "A", days[0])]
    df = spark.createDataFrame(rows, "activity_id string, account_id string, activity_date date")
    got = {(r.window_start, r.window_count) for r in timeline.contact_frequency_breach(df, 3, 7).collect()}
    distinct = {r[0]: r[2] for r in rows}.values()
    want = set()
    for d in set(distinct):
        n = sum(1 for x in distinct if 0 <= (x - d).days <= 6)
        if n > 3:
            want.add((d, n))
    assert got == want
    assert not math.isnan(len(got))


def test_payment_allocation_random_against_fifo(spark):
    import random
    rnd = random.Random(7)
    ptps, pays = [], []
    for i in range(300):
        acct = "HOT" if i % 3 else rnd.choice(["A", "B"])
        day = D(2024, 1, 1 + rnd.randrange(20)) if rnd.random() > 0.05 else None
        ptps.append((f"P{i:04d}", acct, day, round(rnd.choice([5, 50, 500, 5000]) * rnd.random() + 0.01, 2)))
    for i in range(400):
        acct = "HOT" if i % 4 else rnd.choice(["A", "B"])
        day = D(2024, 1, 1 + rnd.randrange(20)) if rnd.random() > 0.05 else None
        pays.append((f"Y{i:04d}", acct, day, round(rnd.choice([1, 30, 300, 3000]) * rnd.random() + 0.01, 2)))
    p = spark.createDataFrame(ptps, "ptp_id string, account_id string, created_date date, promised_amount double") \
        .withColumn("promised_amount", F.col("promised_amount").cast("decimal(18,2)"))
    y = spark.createDataFrame(pays, "payment_id string, account_id string, payment_date date, amount double") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {(r.ptp_id, r.payment_id): r.allocated for r in timeline.payment_allocation_to_promises(p, y).collect()}
    want = {}
    for acct in ["HOT", "A", "B"]:
        want.update(_alloc_bruteforce([(r[0], r[2], r[3]) for r in ptps if r[1] == acct],
                                      [(r[0], r[2], r[3]) for r in pays if r[1] == acct]))
    assert got == want
