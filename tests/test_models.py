"""Approximate aggregates stay inside their bounds; the propensity model
beats the constant on held-out promises; segments and forecast are whole."""

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import approx, models
from recoverlake.plans.context import load_raw, load_silver


@pytest.fixture(scope="module")
def silver(spark, sf_mid):
    return load_silver(spark, sf_mid)


def test_distinct_accounts_within_five_percent(silver):
    est = approx.approx_accounts_contacted_monthly(silver.activities)
    from recoverlake.functions.rules import month_key
    exact = silver.activities.groupBy(month_key("activity_date").alias("month")).agg(
        F.countDistinct("account_id").alias("exact"))
    for r in est.join(exact, "month").collect():
        assert abs(r.accounts - r.exact) <= 0.05 * r.exact


def test_quantiles_are_balances_within_rank_error(silver):
    a = silver.accounts.where(F.col("debt_age_bucket").isNotNull() & F.col("current_balance").isNotNull())
    q = {r.debt_age_bucket: r for r in approx.approx_balance_quantiles(silver.accounts).collect()}
    for bucket, row in q.items():
        vals = sorted(float(v[0]) for v in a.where(F.col("debt_age_bucket") == bucket).select("current_balance").collect())
        n = len(vals)
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[col]
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert min(abs(lo + 1 - p * n), abs(hi + 1 - p * n)) <= 0.01 * n + 1


def test_heavy_accounts(spark, sf_mid):
    raw = load_raw(spark, sf_mid).plain("collection_activities")
    got = {r.account_id for r in approx.heavy_contact_accounts(raw).collect()}
    total = raw.where(F.col("account_id").isNotNull()).count()
    exact = raw.where(F.col("account_id").isNotNull()).groupBy("account_id").count()
    assert {r.account_id for r in exact.where(F.col("count") >= 0.01 * total).collect()} <= got
    assert not ({r.account_id for r in exact.where(F.col("count") < 0.005 * total).collect()} & got)


def test_propensity_beats_constant(spark, sf_mid, silver):
    raw = load_raw(spark, sf_mid)
    scores = models.ptp_kept_propensity(silver.ptps, silver.accounts, raw.plain("debtors"))
    assert scores.count() == silver.ptps.select("ptp_id").distinct().count()
    assert scores.where((F.col("p_kept") < 0) | (F.col("p_kept") > 1)).count() == 0
    lab = (silver.ptps.dropDuplicates(["ptp_id"]).where(F.col("status").isin("kept", "broken"))
           .select("ptp_id", (F.col("status") == "kept").cast("double").alias("y")))
    base = lab.where(~models.is_held_out()).agg(F.avg("y")).first()[0]
    r = lab.where(models.is_held_out()).join(scores, "ptp_id").agg(
        F.avg((F.col("p_kept") - F.col("y")) ** 2).alias("mse"),
        F.avg((F.lit(base) - F.col("y")) ** 2).alias("const")).first()
    assert r.mse < r.const


def test_segments_cover_every_debtor(spark, sf_mid, silver):
    debtors = load_raw(spark, sf_mid).plain("debtors")
    seg = models.debtor_segmentation(debtors, silver.accounts, silver.activities, silver.payments)
    known = debtors.select("debtor_id").union(silver.accounts.select("debtor_id")).where("debtor_id is not null")
    assert seg.count() == seg.select("debtor_id").distinct().count() == known.distinct().count()
    assert seg.select("segment").distinct().count() > 1


def test_forecast_three_months(silver):
    fc = models.cash_forecast(silver.payments, silver.settlements).collect()
    assert [r.months_ahead for r in fc] == [1, 2, 3]
    assert all(r.lower <= r.forecast_cash <= r.upper for r in fc)
