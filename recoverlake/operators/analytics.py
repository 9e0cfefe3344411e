"""Collections analytics over silver tables.

Per-account rollups (account_360, cash waterfall, debtor exposure, cash by
agent, recovery by region) all start from :func:`account_facts`: the four
clean child tables are projected to one narrow schema of measures, unioned
and hash-aggregated once by ``account_id``, then joined to the accounts. That
is one aggregation and one join instead of four joins, partial aggregation
shrinks a hot account to one row per input partition before the exchange,
and a missing account id groups with itself exactly as the null-safe
cleansing join defined it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import (
    MONEY_SUM,
    RIGHT_PARTY_OUTCOMES,
    discount_band,
    floored,
    month_key,
    nan_to_null,
    norm_label,
    pct,
    round_half_even,
    squash_label,
)
from recoverlake.operators.kpis import avg_fraction_pct, band_frame, kept_rate, money_sum
from recoverlake.operators.timeline import distinct_attempts
from recoverlake.session import dealt

KEY = "account_id"

ACCOUNT_ATTRS = ["debtor_id", "original_creditor", "original_balance", "current_balance",
                 "recovery_pct", "assigned_agent", "status", "placement_date",
                 "debt_age_bucket"]


def _null(typ: str) -> Column:
    return F.lit(None).cast(typ)


def account_facts(accounts: DataFrame, activities: DataFrame | None, ptps: DataFrame | None,
                  payments: DataFrame | None, settlements: DataFrame | None) -> DataFrame:
    """One row per clean account with its attributes and child rollups:
    activities, last_activity_date, promises, kept, paid, payments,
    last_payment_date, settled (counts 0 and sums 0 when nothing matches).

    The child tables are projected to numeric and date measures only,
    unioned and hash-aggregated once by account id (partial aggregation
    absorbs hot accounts before the shuffle); the rollup then meets the
    accounts where it was summed, in all shuffle partitions. A missing id is
    told from an empty one by a flag, as plain equality would lose it.
    """
    measures = {
        "activities": "bigint", "last_activity_date": "date", "promises": "bigint",
        "kept": "bigint", "paid": MONEY_SUM, "payments": "bigint",
        "last_payment_date": "date", "settled": MONEY_SUM,
    }

    def shape(df: DataFrame, values: dict) -> DataFrame:
        return df.select(F.col(KEY), *[(values[m] if m in values else _null(t)).cast(t).alias(m)
                                       for m, t in measures.items()])

    parts = []
    if activities is not None:
        parts.append(shape(activities, {"activities": F.lit(1),
                                        "last_activity_date": F.col("activity_date")}))
    if ptps is not None:
        parts.append(shape(ptps, {"promises": F.lit(1),
                                  "kept": F.when(F.col("status") == "kept", 1).otherwise(0)}))
    if payments is not None:
        parts.append(shape(payments, {"paid": F.col("amount"), "payments": F.lit(1),
                                      "last_payment_date": F.col("payment_date")}))
    if settlements is not None:
        parts.append(shape(settlements, {"settled": F.col("settled_amount")}))
    attrs = accounts.select(KEY, *ACCOUNT_ATTRS)
    if not parts:
        return attrs.select("*", *[(F.lit(0) if t != "date" else _null("date")).cast(t).alias(m)
                                   for m, t in measures.items()])
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    none, text = F.col(KEY).isNull(), F.coalesce(KEY, F.lit(""))
    rollup = union.groupBy(text.alias("_rk"), none.alias("_rn")).agg(
        F.sum("activities").alias("activities"),
        F.max("last_activity_date").alias("last_activity_date"),
        F.sum("promises").alias("promises"),
        F.sum("kept").alias("kept"),
        F.sum("paid").alias("paid"),
        F.sum("payments").alias("payments"),
        F.max("last_payment_date").alias("last_payment_date"),
        F.sum("settled").alias("settled"))
    attrs = dealt(attrs.withColumns({"_k": text, "_n": none}), "_k", "_n")
    j = attrs.join(rollup.hint("shuffle_hash"), (F.col("_k") == F.col("_rk")) & (F.col("_n") == F.col("_rn")), "left")
    zero = F.lit(0)
    return j.select(
        KEY, *ACCOUNT_ATTRS,
        F.coalesce("activities", zero).cast("bigint").alias("activities"),
        "last_activity_date",
        F.coalesce("promises", zero).cast("bigint").alias("promises"),
        F.coalesce("kept", zero).cast("bigint").alias("kept"),
        F.coalesce("paid", zero).cast(MONEY_SUM).alias("paid"),
        F.coalesce("payments", zero).cast("bigint").alias("payments"),
        "last_payment_date",
        F.coalesce("settled", zero).cast(MONEY_SUM).alias("settled"))


def distinct_debtors(debtors: DataFrame) -> DataFrame:
    """One row per debtor id: repeated debtor rows are exact copies, so a
    ``distinct`` (a hash aggregate) removes them."""
    return debtors.select("debtor_id", "region", "age_band", "employment_status").distinct()


def with_debtor(df: DataFrame, debtors: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join debtor attributes by debtor id; missing debtors give nulls."""
    d = distinct_debtors(debtors).select(F.col("debtor_id").alias("_did"), *cols)
    return df.join(d, df["debtor_id"] == d["_did"], "left").drop("_did")


def account_360(accounts, activities, ptps, payments, settlements, debtors) -> DataFrame:
    """One wide row per clean account: debtor, balance, contact, promise,
    payment and settlement facts."""
    facts = account_facts(accounts, activities, ptps, payments, settlements)
    facts = with_debtor(facts, debtors, ["region", "employment_status"])
    return facts.select(KEY, "debtor_id", "region", "employment_status", "original_balance",
                        "current_balance", "recovery_pct", "activities", "last_activity_date",
                        "promises", "kept", "paid", "last_payment_date", "settled")


def account_cash_waterfall(accounts, payments, settlements) -> DataFrame:
    """Per clean account: balances against cash received and the unexplained
    gap original - paid - settled - current (null without a current balance)."""
    f = _cash_facts(accounts, payments, settlements)
    gap = (F.col("original_balance") - F.col("paid") - F.col("settled") - F.col("current_balance"))
    return f.select(KEY, "original_balance", "current_balance", "paid", "settled", "payments",
                    gap.cast(MONEY_SUM).alias("gap"))


def _cash_facts(accounts, payments, settlements) -> DataFrame:
    return account_facts(accounts, None, None, payments, settlements)


def debtor_exposure(accounts, payments, settlements) -> DataFrame:
    """Per debtor owning a clean account: accounts, balances, cash collected
    and the number of distinct creditors."""
    f = _cash_facts(accounts, payments, settlements)
    return f.groupBy("debtor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("original_balance").alias("total_original_balance"),
        money_sum("current_balance").alias("total_current_balance"),
        money_sum(F.col("paid") + F.col("settled")).alias("cash_collected"),
        F.countDistinct("original_creditor").cast("bigint").alias("creditors"),
    )


def cash_by_agent(accounts, payments, settlements) -> DataFrame:
    """Cash collected per assigned agent and the agent's share of the book."""
    f = _cash_facts(accounts, payments, settlements)
    per_agent = f.where(F.col("assigned_agent").isNotNull()).groupBy("assigned_agent").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("paid").alias("payments_collected"),
        money_sum("settled").alias("settlements_collected"),
        F.sum("current_balance").alias("_book"))
    book_total = accounts.agg(F.sum("current_balance")).scalar()
    out = per_agent.withColumn("_all", book_total)
    return out.select(
        "assigned_agent", "accounts", "payments_collected", "settlements_collected",
        (F.col("payments_collected") + F.col("settlements_collected")).cast(MONEY_SUM).alias("total_cash"),
        pct(F.coalesce("_book", F.lit(0)), "_all").alias("book_share_pct"))


def recovery_by_region(accounts, debtors, payments, settlements) -> DataFrame:
    """Recovery and cash per normalised debtor region (null region kept)."""
    f = with_debtor(_cash_facts(accounts, payments, settlements), debtors, ["region"])
    return f.groupBy(norm_label("region").alias("region")).agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("original_balance").alias("total_original_balance"),
        avg_fraction_pct().alias("avg_recovery_pct"),
        money_sum(F.col("paid") + F.col("settled")).alias("cash_collected"))


def recovery_by_debtor_segment(accounts, debtors) -> DataFrame:
    """Recovery per (age band, employment status) of the account's debtor."""
    f = with_debtor(accounts, debtors, ["age_band", "employment_status"])
    return f.groupBy("age_band", "employment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("current_balance").alias("total_current_balance"),
        avg_fraction_pct().alias("avg_recovery_pct"))


def recovery_by_creditor(accounts) -> DataFrame:
    """Recovery per creditor name, ignoring case and spacing variants."""
    return accounts.groupBy(squash_label("original_creditor").alias("creditor")).agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("original_balance").alias("total_original_balance"),
        money_sum("current_balance").alias("total_current_balance"),
        money_sum(F.col("original_balance") - F.col("current_balance")).alias("total_recovered"),
        avg_fraction_pct().alias("avg_recovery_pct"))


def account_status_distribution(accounts) -> DataFrame:
    """Clean accounts and balances per stored status, with share of accounts."""
    per = accounts.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        money_sum("original_balance").alias("total_original_balance"),
        money_sum("current_balance").alias("total_current_balance"))
    total = F.sum("accounts").over(Window.partitionBy())
    return per.select("*", pct("accounts", total).alias("share_pct"))


def ptp_kept_rate_by_agent(ptps, accounts) -> DataFrame:
    """Kept rate of resolved promises per assigned agent of the account."""
    a = accounts.select(F.col(KEY).alias("_k"), "assigned_agent")
    per_account = ptps.groupBy(KEY).agg(
        F.count_if(F.col("status") == "kept").alias("k"),
        F.count_if(F.col("status") == "broken").alias("b"))
    j = per_account.join(a, per_account[KEY].eqNullSafe(a["_k"]), "inner")
    per_agent = j.where(F.col("assigned_agent").isNotNull()).groupBy("assigned_agent").agg(
        F.sum("k").cast("bigint").alias("kept"), F.sum("b").cast("bigint").alias("broken"))
    return per_agent.select("assigned_agent", "kept", "broken",
                            kept_rate(F.col("kept"), F.col("broken"), None).alias("kept_rate"))


def discount_effect_on_recovery(settlements, accounts) -> DataFrame:
    """Per discount band: settlements, accounts, mean recovery of the settled
    accounts and settled share of the settled balances."""
    s = settlements.withColumn("discount_band", discount_band("discount_pct")) \
        .where(F.col("discount_band").isNotNull())
    a = accounts.select(F.col(KEY).alias("_k"), "recovery_pct")
    j = s.join(a, s[KEY].eqNullSafe(a["_k"]), "left")
    per = j.groupBy("discount_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("settlements"),
        (F.countDistinct(KEY) + F.max(F.col(KEY).isNull().cast("int"))).cast("bigint").alias("accounts"),
        avg_fraction_pct().alias("avg_recovery_pct"),
        F.sum("settled_amount").alias("_settled"), F.sum("original_balance").alias("_orig"))
    bands = F.broadcast(band_frame(accounts.sparkSession))
    out = per.join(bands, "discount_band", "inner")
    return out.select("discount_band", "settlements", "accounts", "avg_recovery_pct",
                      F.when(F.col("_orig") != 0, pct("_settled", "_orig")).alias("settled_share_pct"),
                      "_band_pos").orderBy("_band_pos").drop("_band_pos")


def right_party_contact_rate(activities) -> DataFrame:
    """Per agent: attempts, right-party contacts, promises and contact rate."""
    a = activities.where(F.col("agent_id").isNotNull() & F.col("outcome").isNotNull())
    per = a.groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("outcome").isin(RIGHT_PARTY_OUTCOMES)).cast("bigint").alias("contacts"),
        F.count_if(F.col("outcome") == "promise_to_pay").cast("bigint").alias("promises"))
    return per.withColumn("rpc_pct", pct("contacts", "attempts"))


def agent_activity_daily(activities) -> DataFrame:
    """Attempts, accounts reached and promises per agent per day."""
    a = activities.where(F.col("agent_id").isNotNull())
    distinct_accounts = F.countDistinct(KEY) + F.max(F.col(KEY).isNull().cast("int"))
    return a.groupBy("agent_id", "activity_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        distinct_accounts.cast("bigint").alias("accounts"),
        F.count_if(F.col("outcome") == "promise_to_pay").cast("bigint").alias("promises"))


def channel_outcome_conversion(activities) -> DataFrame:
    """Per normalised channel: activities ending in a promise or a payment."""
    a = activities.withColumn("channel", norm_label("channel")).where(F.col("channel").isNotNull())
    per = a.groupBy("channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("activities"),
        F.count_if(F.col("outcome") == "promise_to_pay").cast("bigint").alias("promises"),
        F.count_if(F.col("outcome") == "payment_made").cast("bigint").alias("payments"))
    return per.withColumn("conversion_pct", pct(F.col("promises") + F.col("payments"), "activities"))


def monthly_activity_volume(activities) -> DataFrame:
    """Attempts, distinct accounts and promises per month and channel."""
    return activities.groupBy(month_key("activity_date").alias("month"),
                              norm_label("channel").alias("channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.countDistinct(KEY).cast("bigint").alias("accounts"),
        F.count_if(F.col("outcome") == "promise_to_pay").cast("bigint").alias("promises"))


def payment_method_mix_monthly(payments) -> DataFrame:
    """Payments per month and normalised method with the month's amount share."""
    per = payments.groupBy(month_key("payment_date").alias("month"),
                           norm_label("payment_method").alias("method")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        money_sum("amount").alias("amount"))
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", pct("amount", month_total))


def duplicate_payment_suspects(payments) -> DataFrame:
    """Groups of (account, date, amount) captured under two or more ids."""
    p = payments.where(F.col(KEY).isNotNull() & F.col("payment_date").isNotNull())
    per = p.groupBy(KEY, "payment_date", "amount").agg(
        F.countDistinct("payment_id").cast("bigint").alias("ids"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per.where(F.col("ids") >= 2).withColumn(
        "total", (F.col("amount") * F.col("rows")).cast(MONEY_SUM))


def most_contacted_accounts(activities, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most distinct attempts, with share of all attempts."""
    a = distinct_attempts(activities.where(F.col(KEY).isNotNull()), KEY, "agent_id")
    per = a.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                             F.countDistinct("agent_id").cast("bigint").alias("agents"))
    total = a.agg(F.count(F.lit(1))).scalar()
    top = per.orderBy(F.desc("attempts"), F.asc(KEY)).limit(k).withColumn("_total", total)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("attempts"), F.asc(KEY))
    return top.select(F.row_number().over(w).cast("int").alias("position"), KEY, "attempts",
                      "agents", pct("attempts", "_total").alias("share_pct"))


def ptp_amount_share(ptps, accounts) -> DataFrame:
    """Each promise against its account's balance floored at 100."""
    a = accounts.select(F.col(KEY).alias("_k"), "current_balance")
    j = ptps.join(a, ptps[KEY].eqNullSafe(a["_k"]), "left")
    base = floored(F.col("current_balance"), 100.0)
    return j.select("ptp_id", KEY, "promised_amount", base.alias("base"),
                    round_half_even(F.try_divide(F.col("promised_amount").cast("double"),
                                                 base.cast("double")), 4).alias("share"))


def enrich_activities_with_account(activities, accounts) -> DataFrame:
    """Every clean activity with its account's agent and balances."""
    a = accounts.select(F.col(KEY).alias("_k"), "assigned_agent", "original_balance",
                        "current_balance")
    j = activities.join(a, activities[KEY].eqNullSafe(a["_k"]), "left")
    same = F.coalesce(F.col("agent_id") == F.col("assigned_agent"), F.lit(False))
    return j.select("activity_id", KEY, "agent_id", "assigned_agent", "original_balance",
                    "current_balance", same.alias("same_agent"))


def settlement_balance_mismatch(settlements, accounts) -> DataFrame:
    """Settlements whose original balance differs from the account's."""
    a = accounts.select(F.col(KEY).alias("_k"), F.col("original_balance").alias("account_balance"))
    j = settlements.join(a, settlements[KEY].eqNullSafe(a["_k"]), "inner")
    j = j.where(~F.col("original_balance").eqNullSafe(F.col("account_balance")))
    return j.select("settlement_id", KEY, F.col("original_balance").alias("settlement_balance"),
                    "account_balance",
                    (F.col("original_balance") - F.col("account_balance")).cast("decimal(18,2)")
                    .alias("difference"))


def settlement_amount_check(settlements) -> DataFrame:
    """Settlements whose settled amount is not original * (1 - discount)."""
    from recoverlake.functions.rules import nan_to_null

    raw = round_half_even(F.col("original_balance").cast("double")
                          * (F.lit(1.0) - nan_to_null("discount_pct")), 2)
    expected = raw.cast("decimal(18,2)")
    s = settlements.withColumn("expected", expected)
    bad = s.where(F.col("expected").isNull() | (F.col("expected") != F.col("settled_amount")))
    return bad.select("settlement_id", KEY, "settled_amount", "expected",
                      (F.col("settled_amount") - F.col("expected")).cast("decimal(18,2)")
                      .alias("difference"))


def cash_report_text(monthly_cash: DataFrame) -> DataFrame:
    """Monthly cash rendered as rand text with thousands separators."""
    from recoverlake.functions.rules import format_rand

    return monthly_cash.select(
        F.coalesce("month", F.lit("unknown")).alias("month_label"),
        format_rand("payments_collected").alias("payments_text"),
        format_rand("settlements_collected").alias("settlements_text"),
        format_rand("total_cash_collected").alias("total_text"))


def days_to_first_payment(accounts, payments) -> DataFrame:
    """Per clean account: first clean payment date, days from placement and
    the amount paid on that first day."""
    daily = (payments.where(F.col("payment_date").isNotNull())
             .groupBy(KEY, "payment_date").agg(F.sum("amount").alias("_day_amount")))
    first = daily.groupBy(KEY).agg(
        F.min("payment_date").alias("first_payment_date"),
        F.min_by("_day_amount", "payment_date").alias("first_amount")).withColumnRenamed(KEY, "_k")
    j = accounts.join(first, accounts[KEY].eqNullSafe(first["_k"]), "left")
    return j.select(KEY, "debt_age_bucket", "first_payment_date",
                    F.datediff("first_payment_date", "placement_date").cast("int")
                    .alias("days_to_first_payment"),
                    F.col("first_amount").cast(MONEY_SUM).alias("first_amount"))


def _month_index(c) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def placement_cohort_liquidation(accounts, payments, settlements) -> DataFrame:
    """Vintage curve: cumulative cash as a share of placed balance, per
    placement month and whole months since placement.

    Cash is first reduced to one row per (account, month), joined to the
    account's cohort, then to one row per (cohort, age); the dense age range
    per cohort is generated from its bounds, so the final window runs over a
    few thousand rows at most.
    """
    acct = accounts.where(F.col("placement_date").isNotNull()).select(
        F.col(KEY).alias("_k"), _month_index("placement_date").alias("_cm"),
        month_key("placement_date").alias("cohort"), "original_balance")
    placed = acct.groupBy("cohort", "_cm").agg(F.sum("original_balance").alias("placed"))
    cash = (payments.select(KEY, F.col("payment_date").alias("_d"), F.col("amount").alias("_v"))
            .unionByName(settlements.select(KEY, F.col("settlement_date").alias("_d"),
                                            F.col("settled_amount").alias("_v")))
            .where(F.col("_d").isNotNull())
            .groupBy(KEY, _month_index("_d").alias("_m")).agg(F.sum("_v").alias("_v")))
    j = cash.join(acct.select("_k", "_cm", "cohort"), cash[KEY].eqNullSafe(F.col("_k")), "inner")
    by_age = j.groupBy("cohort", (F.col("_m") - F.col("_cm")).cast("int").alias("age")) \
        .agg(F.sum("_v").alias("cash"))
    bounds = by_age.groupBy("cohort").agg(F.min("age").alias("_lo"), F.max("age").alias("_hi"))
    grid = placed.join(bounds, "cohort", "left").select(
        "cohort", "placed",
        F.explode(F.sequence(F.least(F.lit(0), F.coalesce("_lo", F.lit(0))),
                             F.greatest(F.lit(0), F.coalesce("_hi", F.lit(0))))).alias("age"))
    g = grid.join(by_age, ["cohort", "age"], "left")
    w = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("cash", F.coalesce("cash", F.lit(0)).cast(MONEY_SUM))
    g = g.withColumn("cumulative_cash", F.sum("cash").over(w).cast(MONEY_SUM))
    return g.select("cohort", F.col("age").cast("int").alias("age"), "cash", "cumulative_cash",
                    pct("cumulative_cash", "placed").alias("liquidation_pct"))


def settlement_approvals_by_manager(settlements: DataFrame, ceiling: float = 0.7) -> DataFrame:
    """Per approving manager (missing approver as its own row): clean
    settlements, distinct accounts, mean discount as a percentage (averaged
    over whole basis points, so the result does not depend on how rows are
    partitioned), original and settled totals, the discount given away, and
    how many discounts were above ``ceiling`` (the usual upper limit), for
    sign-off oversight."""
    d = nan_to_null("discount_pct")
    return settlements.withColumn("_d", d).groupBy("approved_by").agg(
        F.count(F.lit(1)).cast("bigint").alias("settlements"),
        F.countDistinct(KEY).cast("bigint").alias("accounts"),
        avg_fraction_pct("_d").alias("avg_discount_pct"),
        money_sum("original_balance").alias("total_original"),
        money_sum("settled_amount").alias("total_settled"),
        money_sum(F.col("original_balance") - F.col("settled_amount")).alias("discount_given"),
        F.count_if(d > F.lit(ceiling)).cast("bigint").alias("above_ceiling"))


def payment_reversals_monthly(raw_payments: DataFrame, clean_payments: DataFrame,
                              keys: DataFrame) -> DataFrame:
    """Per calendar month: payment reversals (negative amounts) on clean
    accounts, the amount reversed, clean cash collected and the net.

    Reversals never reach the silver payments table, which keeps positive
    amounts only, so this reads the raw feed restricted to clean accounts
    (a null-safe semi join). Both sides are reduced to one row per month
    before the full outer join on month (the null month matches itself).
    """
    from recoverlake.operators.cleanse import matches_key

    rev = matches_key(raw_payments.where((F.col("amount") < 0) & ~F.isnan("amount")), keys)
    r = rev.groupBy(month_key("payment_date").alias("_rm")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reversals"),
        money_sum(-F.col("amount").cast("decimal(18,2)")).alias("reversed_amount"))
    c = clean_payments.groupBy(month_key("payment_date").alias("_cm")).agg(
        money_sum("amount").alias("collected"))
    j = r.join(c, r["_rm"].eqNullSafe(c["_cm"]), "full_outer")
    collected = F.coalesce("collected", F.lit(0)).cast(MONEY_SUM)
    reversed_ = F.coalesce("reversed_amount", F.lit(0)).cast(MONEY_SUM)
    return j.select(F.coalesce("_rm", "_cm").alias("month"),
                    F.coalesce("reversals", F.lit(0)).cast("bigint").alias("reversals"),
                    reversed_.alias("reversed_amount"), collected.alias("collected"),
                    (collected - reversed_).cast(MONEY_SUM).alias("net_collected"))
