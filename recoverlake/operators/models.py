"""Learned and fitted models: promise-kept propensity, debtor segments and
a cash forecast. Training and scoring run as Spark ML pipelines, so features
are built and models fitted on the cluster, never on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.functions.rules import DEFAULT_AS_OF, MONEY_SUM, RIGHT_PARTY_OUTCOMES, norm_label
from recoverlake.operators.analytics import account_facts, distinct_debtors
from recoverlake.operators.kpis import monthly_cash_collected
from recoverlake.session import stored

KEY = "account_id"

CATEGORICAL = ["employment_status", "age_band", "debt_age_bucket", "region", "account_status"]
NUMERIC = ["log_amount", "term_days", "amount_share", "log_original", "recovery", "days_overdue",
           "created_month"]


def promise_features(ptps: DataFrame, accounts: DataFrame, debtors: DataFrame) -> DataFrame:
    """One row per distinct promise id with features from the promise, its
    account and its debtor; the promise's own status is only carried as the
    label source, never as a feature."""
    p = ptps.dropDuplicates(["ptp_id"])
    a = accounts.select(F.col(KEY).alias("_k"), "debtor_id", "current_balance", "original_balance",
                        "recovery_pct", "days_overdue", "debt_age_bucket",
                        F.col("status").alias("account_status"))
    d = distinct_debtors(debtors).select(F.col("debtor_id").alias("_d"), "employment_status",
                                         "age_band", norm_label("region").alias("region"))
    j = p.join(a, p[KEY].eqNullSafe(a["_k"]), "left").join(d, F.col("debtor_id") == F.col("_d"), "left")
    amount = F.col("promised_amount").cast("double")
    base = F.greatest(F.coalesce(F.col("current_balance").cast("double"), F.lit(100.0)), F.lit(100.0))
    return j.select(
        "ptp_id", F.col("status").alias("_status"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.coalesce(amount, F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.datediff("promised_date", "created_date"), F.lit(0)).cast("double").alias("term_days"),
        F.coalesce(amount / base, F.lit(0.0)).alias("amount_share"),
        F.log1p(F.coalesce(F.col("original_balance").cast("double"), F.lit(0.0))).alias("log_original"),
        F.coalesce(F.col("recovery_pct"), F.lit(0.0)).alias("recovery"),
        F.coalesce(F.col("days_overdue"), F.lit(0)).cast("double").alias("days_overdue"),
        F.coalesce(F.month("created_date"), F.lit(0)).cast("double").alias("created_month"),
    )


def is_held_out(ptp_id_col: str = "ptp_id"):
    """Promises whose id ends in 0 or 1 are kept out of training."""
    return F.substring(F.col(ptp_id_col), -1, 1).isin("0", "1")


def ptp_kept_propensity(ptps: DataFrame, accounts: DataFrame, debtors: DataFrame) -> DataFrame:
    """Probability that each distinct clean promise is kept.

    A regularised logistic regression is fitted on resolved promises
    ('kept' = 1, 'broken' = 0) outside the hold-out set, then every promise
    is scored. Returns (ptp_id, p_kept)."""
    feats = promise_features(ptps, accounts, debtors)
    label = F.when(F.col("_status") == "kept", 1.0).when(F.col("_status") == "broken", 0.0)
    feats = stored(feats.withColumn("label", label), "promise_features")
    train = feats.where(F.col("label").isNotNull() & ~is_held_out())
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=NUMERIC, outputCol="_num"),
              StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
              VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["_num_s"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                                 elasticNetParam=0.0, maxIter=50)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(feats)
    return scored.select("ptp_id", vector_to_array("probability")[1].alias("p_kept"))


def debtor_features(debtors, accounts, activities, payments) -> DataFrame:
    """Per debtor: balances, recovery, contact outcome shares and payments.

    Every debtor of ``debtors`` or of an account has a row; without clean accounts
    all features are 0. Counts, balances and the paid share are heavy-tailed, so
    they enter on a log scale; otherwise a few extreme debtors would claim a
    cluster of their own."""
    facts = account_facts(accounts, None, None, payments, None)
    acts = activities.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_att"),
        F.count_if(F.col("outcome").isin(RIGHT_PARTY_OUTCOMES)).alias("_rpc"),
        F.count_if(F.col("outcome") == "promise_to_pay").alias("_ptp"),
        F.count_if(F.col("outcome") == "wrong_number").alias("_wrong")).withColumnRenamed(KEY, "_ak")
    j = facts.join(acts, facts[KEY].eqNullSafe(acts["_ak"]), "left")
    per = j.groupBy("debtor_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("original_balance").cast("double").alias("original_balance"),
        F.coalesce(F.sum("current_balance"), F.lit(0)).cast("double").alias("current_balance"),
        F.coalesce(F.avg("recovery_pct"), F.lit(0.0)).alias("recovery"),
        F.coalesce(F.sum("_att"), F.lit(0)).alias("attempts"),
        F.coalesce(F.sum("_rpc"), F.lit(0)).alias("_rpc"),
        F.coalesce(F.sum("_ptp"), F.lit(0)).alias("_ptp"),
        F.coalesce(F.sum("_wrong"), F.lit(0)).alias("_wrong"),
        F.sum("paid").cast("double").alias("cash"))
    known = distinct_debtors(debtors).select("debtor_id")
    per = per.where("debtor_id is not null").join(known, "debtor_id", "full").na.fill(0)
    att = F.greatest(F.col("attempts"), F.lit(1)).cast("double")
    return per.select(
        "debtor_id", F.log1p(F.col("accounts").cast("double")).alias("accounts"),
        F.log1p(F.greatest(F.col("original_balance"), F.lit(0.0))).alias("original_balance"),
        F.log1p(F.greatest(F.col("current_balance"), F.lit(0.0))).alias("current_balance"),
        "recovery", F.log1p(F.col("attempts").cast("double")).alias("attempts"),
        (F.col("_rpc") / att).alias("contact_rate"), (F.col("_ptp") / att).alias("promise_rate"),
        (F.col("_wrong") / att).alias("wrong_rate"), "cash",
        F.log1p(F.col("cash") / F.greatest(F.col("original_balance"), F.lit(1.0))).alias("cash_share"))


SEGMENT_FEATURES = ["accounts", "original_balance", "current_balance", "recovery", "attempts",
                    "contact_rate", "promise_rate", "wrong_rate", "cash_share"]


def debtor_segmentation(debtors, accounts, activities, payments, k: int = 5,
                        seed: int = 7) -> DataFrame:
    """Cluster debtors into ``k`` behaviour segments with k-means on
    standardised features. Returns debtor_id, segment and the features."""
    feats = stored(debtor_features(debtors, accounts, activities, payments), "debtor_features")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)])
    model = pipe.fit(feats)
    return model.transform(feats).select("debtor_id", F.col("segment").cast("int").alias("segment"),
                                         *SEGMENT_FEATURES, "cash")


def cash_forecast(payments: DataFrame, settlements: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast monthly cash for the ``horizon`` months after the last month
    of history with a least-squares linear trend over all months; includes a ~95% band from the fit's residual
    spread. The monthly series is aggregated first, and the fit's
    coefficients are scalar subqueries over those few rows."""
    monthly = monthly_cash_collected(payments, settlements).where(F.col("month").isNotNull())
    idx = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1)
    series = monthly.select(idx.alias("t"), F.col("total_cash_collected").cast("double").alias("y"))
    mean_t = series.agg(F.avg("t")).scalar()
    mean_y = series.agg(F.avg("y")).scalar()
    slope = series.agg(F.when(F.var_pop("t") > 0, F.covar_pop("t", "y") / F.var_pop("t"))
                       .otherwise(F.lit(0.0))).scalar()
    fitted = mean_y + slope * (F.col("t") - mean_t)
    spread = series.agg(F.stddev_samp(F.col("y") - fitted)).scalar()
    ahead = series.agg(F.max("t").alias("_last")).select(
        "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t = F.col("_last") + F.col("h")
    point = mean_y + slope * (t - mean_t)
    band = F.lit(1.96) * F.coalesce(spread, F.lit(0.0))
    month = F.format_string("%04d-%02d", F.floor(t / 12).cast("int"), (t % 12 + 1).cast("int"))
    return ahead.select(month.alias("month"), F.col("h").cast("int").alias("months_ahead"),
                        point.cast(MONEY_SUM).alias("forecast_cash"),
                        (point - band).cast(MONEY_SUM).alias("lower"),
                        (point + band).cast(MONEY_SUM).alias("upper")).orderBy("month")


ESTIMATE_FEATURES = ["log_balance", "days_placed", "log_paid", "log_recent", "payments", "days_since_payment", "paid_share"]


def _months_later(day: dt.date, months: int) -> dt.date:
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, day.day)


def payment_outlook(accounts: DataFrame, payments: DataFrame, day: dt.date, months: int) -> DataFrame:
    """Per account what is known of it before ``day``, and ``cash``: its payments in the ``months`` from then on.

    Of the account only the balance and day of placement are used, which don't change later.
    """
    paid, end = payments.where("payment_date is not null"), _months_later(day, months)
    before, when = F.col("payment_date") < F.lit(day), F.col("payment_date")
    recent = before & (when >= F.lit(_months_later(day, -months)))
    amount = F.col("amount").cast("double")
    rollup = paid.groupBy(F.col(KEY).alias("_key")).agg(
        F.sum(F.when(before, amount)).alias("_paid"), F.sum(F.when(recent, amount)).alias("_recent"), F.count_if(before).alias("_n"),
        F.max(F.when(before, when)).alias("_last"), F.sum(F.when((when >= F.lit(day)) & (when < F.lit(end)), amount)).alias("_cash"))
    j = accounts.join(rollup, accounts[KEY].eqNullSafe(rollup["_key"]), "left")
    balance, total = F.coalesce(F.col("original_balance").cast("double"), F.lit(0.0)), F.coalesce("_paid", F.lit(0.0))
    placed = F.coalesce(F.datediff(F.lit(day), "placement_date"), F.lit(0)).cast("double")
    return j.select(
        KEY, "placement_date", F.log1p(balance).alias("log_balance"), placed.alias("days_placed"), F.log1p(total).alias("log_paid"),
        F.log1p(F.coalesce("_recent", F.lit(0.0))).alias("log_recent"), F.coalesce("_n", F.lit(0)).cast("double").alias("payments"),
        F.coalesce(F.datediff(F.lit(day), "_last").cast("double"), placed).alias("days_since_payment"),
        F.coalesce(F.try_divide(total, balance), F.lit(0.0)).alias("paid_share"), F.coalesce("_cash", F.lit(0.0)).alias("cash"))


def expected_payments(accounts: DataFrame, payments: DataFrame, day: dt.date, months: int) -> DataFrame:
    """(account_id, estimate): payments expected on each account in the ``months`` from ``day`` on.

    Boosted trees learn from the accounts placed ``months`` before ``day`` what these paid until then, so nothing
    dated ``day`` or later is used.
    """
    earlier = _months_later(day, -months)
    columns = VectorAssembler(inputCols=ESTIMATE_FEATURES, outputCol="features")
    known = accounts.where(F.col("placement_date") < F.lit(earlier))
    train = stored(payment_outlook(known, payments.where(F.col("payment_date") < F.lit(day)), earlier, months), "payment_outlook")
    rows = columns.transform(payment_outlook(accounts, payments, day, months).drop("cash"))
    if train.isEmpty():
        return rows.select(KEY, F.lit(0.0).alias("estimate"))
    model = GBTRegressor(labelCol="cash", maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.7, seed=7).fit(columns.transform(train))
    return model.transform(rows).select(KEY, F.greatest("prediction", F.lit(0.0)).alias("estimate"))


def recoverable_book_estimate(accounts: DataFrame, payments: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Cash that each account is expected to pay in the ``months`` from ``as_of`` on, beside a back-test.

    ``backtest_cash`` is the same estimate made ``months`` earlier, to be compared with what was paid since; null for accounts
    that had not been placed by then.
    """
    day = _months_later(as_of, -months)
    tested = expected_payments(accounts.where(F.col("placement_date") < F.lit(day)), payments, day, months)
    tested = tested.select(F.col(KEY).alias("_key"), F.col("estimate").alias("backtest_cash"))
    expected = expected_payments(accounts, payments, as_of, months).withColumnRenamed("estimate", "expected_cash")
    return expected.join(tested, expected[KEY].eqNullSafe(tested["_key"]), "left").select(KEY, "expected_cash", "backtest_cash")
