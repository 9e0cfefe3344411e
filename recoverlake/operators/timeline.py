"""Time-aware operators on contact attempts, promises and payments.

A handful of accounts can hold a large share of all contact attempts, so
every operator here first reduces rows to one per (account, day) with a
partially-aggregated group-by. Windows keyed by account then run over at most
one row per calendar day of history, however many attempts the account has.

As-of lookups ("latest contact on or before the payment date", "payments up
to a date") never pair rows inside an account. Both sides are reduced to
(account, day) points, unioned, and a single ordered sweep carries the last
value or the running sum forward; results are joined back on (account, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import (
    DEFAULT_AS_OF,
    MONEY_SUM,
    RIGHT_PARTY_OUTCOMES,
    norm_label,
    pct,
    round_half_even,
)
from recoverlake.session import checkpoint_root, dealt

KEY = "account_id"


def distinct_attempts(activities: DataFrame, *cols: str) -> DataFrame:
    """One row per activity id with the given columns.

    Rows that share an activity id are exact copies, so a plain ``distinct``
    over the projected columns removes the copies. It runs as a hash
    aggregate on the projected columns only, where deduplicating by id
    alone would carry every column (free-text notes included) through a
    sort-based aggregate. The rows are dealt by activity id first: they may come
    grouped by account, and one task would then hold all ids of a hot account."""
    return dealt(activities.select("activity_id", *cols), "activity_id").distinct()


def _day_number(c) -> Column:
    """Days since the epoch, for range frames over dates."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def contact_frequency_breach(activities: DataFrame, limit: int = 3, span_days: int = 7) -> DataFrame:
    """(account, window_start) where attempts in [start, start + span - 1]
    exceed ``limit``; one candidate start per day with an attempt.

    Copies of an attempt have its account and day, so dealt by these, attempts are
    made distinct and counted in the same task."""
    a = dealt(activities.where(F.col(KEY).isNotNull()).select("activity_id", KEY, "activity_date"),
              KEY, "activity_date").distinct()
    daily = a.groupBy(KEY, "activity_date").agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(KEY).orderBy(_day_number("activity_date"))
         .rangeBetween(0, span_days - 1))
    counted = dealt(daily, KEY).select(KEY, F.col("activity_date").alias("window_start"),
                           F.sum("_n").over(w).cast("bigint").alias("window_count"))
    return counted.where(F.col("window_count") > limit)


def account_contact_sessions(activities: DataFrame, gap_days: int = 2) -> DataFrame:
    """Group each account's attempts into sessions split by quiet gaps of
    more than ``gap_days`` days between consecutive attempt dates."""
    a = distinct_attempts(activities, KEY, "activity_date", "channel", "outcome").where(F.col(KEY).isNotNull())
    per_day = a.groupBy(KEY, "activity_date", norm_label("channel").alias("_ch")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("outcome") == "promise_to_pay").cast("int")).alias("_p"))
    order = Window.partitionBy(KEY).orderBy("activity_date", "_ch")
    prev = F.lag("activity_date").over(order)
    starts = dealt(per_day, KEY).withColumn(
        "_new", F.when(prev.isNull() | (F.datediff("activity_date", prev) > gap_days), 1).otherwise(0))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    sessions = starts.withColumn("_sid", F.sum("_new").over(running))
    return sessions.groupBy(KEY, "_sid").agg(
        F.min("activity_date").alias("session_start"),
        F.max("activity_date").alias("session_end"),
        F.sum("_n").cast("bigint").alias("attempts"),
        F.countDistinct("_ch").cast("bigint").alias("channels"),
        F.coalesce(F.max("_p") == 1, F.lit(False)).alias("promised"),
    ).drop("_sid")


def latest_contact_by_day(activities: DataFrame) -> DataFrame:
    """Per (account, day): the latest attempt by logged time, then id.

    Dealt by activity id, the rows of a hot account are reduced to days in many tasks."""
    a = dealt(activities.where(F.col(KEY).isNotNull()).select(
        KEY, "logged_ts", "activity_id", "channel", "agent_id", "activity_date"), "activity_id")
    latest = F.max(F.struct(F.col("logged_ts"), F.col("activity_id"),
                            F.lower(F.trim("channel")).alias("channel"), F.col("agent_id"),
                            F.col("activity_date")))
    return a.groupBy(KEY, F.col("activity_date").alias("_day")).agg(latest.alias("_act"))


def as_of_latest(points: DataFrame, events: DataFrame, value: str) -> DataFrame:
    """For each (account, _day) in ``points``, the ``value`` of the latest
    ``events`` row with the same account and ``_day`` on or before it.

    Both inputs hold at most one row per (account, day). The sweep orders
    events before points on the same day, so "on or before" holds.
    """
    p = points.select(KEY, "_day", F.lit(1).alias("_is_point"),
                      F.lit(None).cast(events.schema[value].dataType).alias(value))
    e = events.select(KEY, "_day", F.lit(0).alias("_is_point"), F.col(value))
    w = (Window.partitionBy(KEY).orderBy("_day", "_is_point")
         .rowsBetween(Window.unboundedPreceding, 0))
    swept = dealt(p.unionByName(e), KEY).withColumn(value, F.last(value, ignorenulls=True).over(w))
    return swept.where(F.col("_is_point") == 1).drop("_is_point")


def last_contact_before_payment(payments: DataFrame, activities: DataFrame) -> DataFrame:
    """Each dated clean payment with the latest clean contact on the same
    account on or before its date (null columns when there is none)."""
    pays = payments.where(F.col("payment_date").isNotNull())
    points = pays.where(F.col(KEY).isNotNull()).select(
        KEY, F.col("payment_date").alias("_day")).distinct()
    found = as_of_latest(points, latest_contact_by_day(activities), "_act")
    found = found.select(F.col(KEY).alias("_k"), F.col("_day").alias("_pd"), "_act")
    j = pays.join(found, (pays[KEY] == found["_k"]) & (pays["payment_date"] == found["_pd"]), "left")
    return j.select(
        "payment_id", KEY, "amount",
        F.col("_act.activity_id").alias("activity_id"),
        F.col("_act.channel").alias("channel"),
        F.col("_act.agent_id").alias("agent_id"),
        F.datediff("payment_date", F.col("_act.activity_date")).cast("int").alias("days_before"),
    )


def channel_payment_attribution(last_contacts: DataFrame, window_days: int = 30) -> DataFrame:
    """Payments attributed to the channel of the last contact within
    ``window_days`` days before them; the rest go to the null channel."""
    attributed = F.when((F.col("days_before") <= window_days) & F.col("channel").isNotNull(),
                        F.col("channel"))
    rows = last_contacts.withColumn("_ch", attributed)
    return rows.groupBy(F.col("_ch").alias("channel")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
        round_half_even(F.avg(F.when(F.col("_ch").isNotNull(), F.col("days_before"))), 2)
        .alias("avg_days"))


def broken_promise_followup(ptps: DataFrame, activities: DataFrame, accounts: DataFrame,
                            days: int = 7) -> DataFrame:
    """Broken promises with no contact on the account in the ``days`` days
    after the promised date: a work queue, one row per promise id.

    Each promise's follow-up days are generated (``days`` rows per distinct
    (account, promised date)) and matched to distinct contact days with an
    equi-join, so no promise is compared with all of an account's contacts.
    """
    broken = ptps.where((F.col("status") == "broken") & F.col("promised_date").isNotNull())
    due_points = broken.where(F.col(KEY).isNotNull()).select(KEY, "promised_date").distinct()
    followup_days = due_points.select(
        KEY, "promised_date",
        F.explode(F.sequence(F.date_add("promised_date", 1), F.date_add("promised_date", days)))
        .alias("_day"))
    contact_days = activities.where(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("_k"), F.col("activity_date").alias("_cd")).distinct()
    covered = followup_days.join(
        contact_days, (followup_days[KEY] == contact_days["_k"]) & (followup_days["_day"] == contact_days["_cd"]),
        "left_semi").select(F.col(KEY).alias("_ck"), F.col("promised_date").alias("_cp")).distinct()
    open_ = broken.join(covered, (broken[KEY] == covered["_ck"]) & (broken["promised_date"] == covered["_cp"]),
                        "left_anti")
    one = open_.dropDuplicates(["ptp_id"])
    a = accounts.select(F.col(KEY).alias("_ak"), "assigned_agent")
    j = one.join(a, one[KEY].eqNullSafe(a["_ak"]), "left")
    return j.select("ptp_id", KEY, "promised_date", "promised_amount", "assigned_agent")


def wrong_number_skip_trace(activities: DataFrame, min_wrong: int = 3) -> DataFrame:
    """Accounts with at least ``min_wrong`` wrong-number attempts, whether a
    right-party contact happened after the last of them."""
    a = distinct_attempts(activities, KEY, "outcome", "activity_date").where(
        F.col(KEY).isNotNull() & F.col("outcome").isNotNull())
    wrong = F.col("outcome") == "wrong_number"
    rpc = F.col("outcome").isin(RIGHT_PARTY_OUTCOMES)
    per = a.groupBy(KEY).agg(
        F.count_if(wrong).cast("bigint").alias("wrong_numbers"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max(F.when(wrong, F.col("activity_date"))).alias("last_wrong_date"),
        F.max(F.when(rpc, F.col("activity_date"))).alias("_last_rpc"))
    return per.where(F.col("wrong_numbers") >= min_wrong).select(
        KEY, "wrong_numbers", "attempts", "last_wrong_date",
        F.coalesce(F.col("_last_rpc") > F.col("last_wrong_date"), F.lit(False)).alias("later_contact"))


def running_total_at(points: DataFrame, events: DataFrame) -> DataFrame:
    """For each (account, _day) point, the sum of event ``_v`` with the same
    account (missing ids group together) and ``_day`` on or before it."""
    p = points.select(KEY, "_day", F.lit(1).alias("_is_point"), F.lit(None).cast(MONEY_SUM).alias("_v"))
    e = events.select(KEY, "_day", F.lit(0).alias("_is_point"), F.col("_v").cast(MONEY_SUM))
    w = (Window.partitionBy(KEY).orderBy("_day", "_is_point")
         .rowsBetween(Window.unboundedPreceding, 0))
    swept = p.unionByName(e).withColumn("_total", F.coalesce(F.sum("_v").over(w), F.lit(0)))
    return swept.where(F.col("_is_point") == 1).select(KEY, "_day", "_total")


def ptp_payment_reconciliation(ptps: DataFrame, payments: DataFrame,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each dated promise against the payments made inside its window
    [created_date, promised_date]: paid, honoured, due and whether the stored
    status agrees. A payment may count toward several promises.

    paid_in_window = S(promised_date) - S(created_date - 1) where S is the
    account's running payment total; S is evaluated with one sweep over
    (account, day) points and checkpointed, since both ends read it.
    """
    p = ptps.where(F.col("created_date").isNotNull() & F.col("promised_date").isNotNull())
    daily = (payments.where(F.col("payment_date").isNotNull())
             .groupBy(KEY, F.col("payment_date").alias("_day")).agg(F.sum("amount").alias("_v")))
    points = (p.select(KEY, F.col("promised_date").alias("_day"))
              .unionByName(p.select(KEY, F.date_sub("created_date", 1).alias("_day"))).distinct())
    checkpoint_root(p.sparkSession)
    totals = running_total_at(points, daily).checkpoint()
    hi = totals.select(F.col(KEY).alias("_hk"), F.col("_day").alias("_hd"), F.col("_total").alias("_hi"))
    lo = totals.select(F.col(KEY).alias("_lk"), F.col("_day").alias("_ld"), F.col("_total").alias("_lo"))
    j = p.join(hi, p[KEY].eqNullSafe(hi["_hk"]) & (p["promised_date"] == hi["_hd"]), "left")
    j = j.join(lo, j[KEY].eqNullSafe(lo["_lk"]) & (F.date_sub(j["created_date"], 1) == lo["_ld"]), "left")
    paid = F.coalesce("_hi", F.lit(0)) - F.coalesce("_lo", F.lit(0))
    paid = F.when(F.col("promised_date") >= F.col("created_date"), paid).otherwise(0).cast(MONEY_SUM)
    j = j.withColumn("paid_in_window", paid)
    honoured = F.col("paid_in_window") >= F.col("promised_amount")
    due = F.col("promised_date") <= F.lit(as_of)
    agrees = due & ((honoured & (F.col("status") == "kept")) | (~honoured & (F.col("status") == "broken")))
    return j.select("ptp_id", KEY, "status", "paid_in_window",
                    honoured.alias("honoured"), due.alias("due"),
                    F.coalesce(agrees, F.lit(False)).alias("agrees"))


FAR_FUTURE = dt.date(9999, 12, 31)


def allocated_ranges(items: DataFrame) -> DataFrame:
    """Start and end, in cents, of each item on its account's running total of promises.

    A promise covers its own amount. A payment covers what it settles of the
    promises made up to its day: the running total of payments less the surplus so
    far, which is the most that payments have ever exceeded promises. Items are
    ordered by (day, id), missing days last. The running totals are windows over
    the account's days, then sums inside a day, so that no window spans all of an
    account's items.
    """
    items = items.withColumn("_day", F.coalesce("_d", F.lit(FAR_FUTURE)))
    daily = items.groupBy(KEY, "_day").agg(
        F.sum(F.when(F.col("_side") == 0, F.col("_amt")).otherwise(0)).alias("_p"),
        F.sum(F.when(F.col("_side") == 1, F.col("_amt")).otherwise(0)).alias("_q"))
    days = Window.partitionBy(KEY).orderBy("_day")
    up_to, before = (days.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    daily = daily.withColumns({"_promised": F.sum("_p").over(up_to), "_paid": F.sum("_q").over(up_to)})
    surplus = F.greatest(F.max(F.col("_paid") - F.col("_promised")).over(before), F.lit(0))
    d = daily.select(F.col(KEY).alias("_dk"), F.col("_day").alias("_dd"), "_promised",
                     (F.col("_promised") - F.col("_p")).alias("_p0"),
                     (F.col("_paid") - F.col("_q") - surplus).alias("_q0"))
    within = Window.partitionBy(KEY, "_side", "_day").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    items = items.withColumn("_in_day", F.sum("_amt").over(within))
    j = items.join(d, items[KEY].eqNullSafe(d["_dk"]) & (items["_day"] == d["_dd"]))
    end = F.when(F.col("_side") == 0, F.col("_p0")).otherwise(F.col("_q0")) + F.col("_in_day")
    return j.select(KEY, "_side", "_id", F.least(end - F.col("_amt"), "_promised").alias("_start"),
                    F.least(end, "_promised").alias("_end")).where("_start < _end")


def payment_allocation_to_promises(ptps: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each account's payments to its open promises first-in first-out.

    A payment settles the oldest promises made on or before its day that earlier
    payments have left open; what exceeds them is not allocated. Promises are
    taken in (created_date, ptp_id) order and payments in (payment_date,
    payment_id) order, missing days last; each distinct id counts once (rows that
    share an id are exact copies). Rows: account_id, ptp_id, payment_id,
    allocated; open remainders and unused amounts are not listed.

    Promises and payments lie as ranges on one line per account
    (:func:`allocated_ranges`). The lines are cut at multiples of the mean amount,
    which makes at most two pieces an item on average and spreads a hot account
    over many tasks, and each stretch of a line is swept in order: from one range
    start to the next, one promise and one payment apply. No item meets another in
    a join.
    """
    pr = (ptps.where(F.col("promised_amount") > 0)
          .select(KEY, F.col("ptp_id").alias("_id"), F.col("created_date").alias("_d"),
                  (F.col("promised_amount") * 100).cast("long").alias("_amt"), F.lit(0).alias("_side"))
          .distinct())
    pa = (payments.where(F.col("amount") > 0)
          .select(KEY, F.col("payment_id").alias("_id"), F.col("payment_date").alias("_d"),
                  (F.col("amount") * 100).cast("long").alias("_amt"), F.lit(1).alias("_side"))
          .distinct())
    checkpoint_root(ptps.sparkSession)
    ranges = allocated_ranges(pr.unionByName(pa)).checkpoint()
    width = ranges.agg(F.coalesce(F.ceil(F.avg(F.col("_end") - F.col("_start"))), F.lit(1))).scalar()
    pieces = ranges.withColumn("_width", width).withColumn(
        "_b", F.explode(F.expr("sequence(_start div _width, (_end - 1) div _width)")))
    pieces = pieces.withColumns({"_start": F.greatest("_start", F.col("_b") * F.col("_width")),
                                 "_end": F.least("_end", (F.col("_b") + 1) * F.col("_width"))})
    line = Window.partitionBy(KEY, "_b").orderBy("_start", "_side")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)

    def current(side: int) -> Column:
        return F.last(F.when(F.col("_side") == side, F.struct("_id", "_end")), ignorenulls=True).over(so_far)

    swept = pieces.select(KEY, "_start", current(0).alias("_p"), current(1).alias("_q"),
                          F.lead("_start").over(line).alias("_next"))
    amount = F.least("_next", "_p._end", "_q._end") - F.col("_start")
    found = swept.where(F.col("_p").isNotNull() & F.col("_q").isNotNull() & (amount > 0))
    return found.groupBy(KEY, F.col("_p._id").alias("ptp_id"), F.col("_q._id").alias("payment_id")).agg(
        (F.sum(amount) / 100).cast(MONEY_SUM).alias("allocated"))


def promise_cure_rate(ptps: DataFrame, payments: DataFrame, accounts: DataFrame,
                      days: int = 30) -> DataFrame:
    """Per stored debt age bucket: broken promises and how many were cured by
    a clean payment on the same account within ``days`` days after the
    promised date (a missing account never matches).

    The cure test is a range sum S(promised + days) - S(promised) of the
    account's running payment total, evaluated with the same (account, day)
    sweep as the reconciliation, so no promise meets each payment.
    """
    broken = (ptps.where((F.col("status") == "broken") & F.col("promised_date").isNotNull())
              .dropDuplicates(["ptp_id"]))
    daily = (payments.where(F.col("payment_date").isNotNull() & F.col(KEY).isNotNull())
             .groupBy(KEY, F.col("payment_date").alias("_day")).agg(F.sum("amount").alias("_v")))
    keyed = broken.where(F.col(KEY).isNotNull())
    points = (keyed.select(KEY, F.col("promised_date").alias("_day"))
              .unionByName(keyed.select(KEY, F.date_add("promised_date", days).alias("_day"))).distinct())
    checkpoint_root(keyed.sparkSession)
    totals = running_total_at(points, daily).checkpoint()
    hi = totals.select(F.col(KEY).alias("_hk"), F.col("_day").alias("_hd"), F.col("_total").alias("_hi"))
    lo = totals.select(F.col(KEY).alias("_lk"), F.col("_day").alias("_ld"), F.col("_total").alias("_lo"))
    j = broken.join(hi, (broken[KEY] == hi["_hk"]) & (F.date_add(broken["promised_date"], days) == hi["_hd"]), "left")
    j = j.join(lo, (j[KEY] == lo["_lk"]) & (j["promised_date"] == lo["_ld"]), "left")
    cured = F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0)) > 0
    a = accounts.select(F.col(KEY).alias("_ak"), "debt_age_bucket")
    j = j.withColumn("_cured", cured).join(a, j[KEY].eqNullSafe(a["_ak"]), "left")
    per = j.groupBy("debt_age_bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("broken_promises"),
        F.count_if("_cured").cast("bigint").alias("cured"))
    return per.withColumn("cure_rate_pct", pct("cured", "broken_promises"))


def promise_to_cash_conversion(ptps: DataFrame, activities: DataFrame, payments: DataFrame) -> DataFrame:
    """Per agent and channel: promises obtained, the amount promised and the cash that came of it.

    A promise is credited to the latest contact on its account, up to the day it was made, that ended in a
    promise; without one, agent and channel are null. Its cash is what payments settle of it when they are
    allocated in date order (:func:`payment_allocation_to_promises`).
    """
    one = ptps.select("ptp_id", KEY, "created_date", "promised_amount").distinct()
    obtained = activities.where("outcome = 'promise_to_pay' and activity_date is not null").groupBy(
        KEY, F.col("activity_date").alias("_day")).agg(
        F.max(F.struct("logged_ts", "activity_id", "agent_id", norm_label("channel").alias("channel"))).alias("_act"))
    points = one.where("created_date is not null").select(KEY, F.col("created_date").alias("_day")).distinct()
    found = as_of_latest(points, obtained, "_act").select(F.col(KEY).alias("_key"), "_day", "_act")
    cash = payment_allocation_to_promises(ptps, payments).groupBy(F.col("ptp_id").alias("_id")).agg(F.sum("allocated").alias("_cash"))
    j = one.join(found, one[KEY].eqNullSafe(found["_key"]) & (one["created_date"] == found["_day"]), "left")
    j = j.join(cash, j["ptp_id"] == cash["_id"], "left")
    return j.groupBy(F.col("_act.agent_id").alias("agent_id"), F.col("_act.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("promises"), F.coalesce(F.sum("promised_amount"), F.lit(0)).cast(MONEY_SUM).alias("promised"),
        F.coalesce(F.sum("_cash"), F.lit(0)).cast(MONEY_SUM).alias("cash")).withColumn("conversion_pct", pct("cash", "promised"))
