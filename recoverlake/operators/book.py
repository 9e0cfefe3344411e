"""The book over time and by every cut: dashboard totals, month-end balances, account versions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import BUCKET_LABELS, MONEY_SUM, debt_age_bucket, money, month_key, norm_label
from recoverlake.operators.analytics import with_debtor
from recoverlake.operators.cleanse import above_zero, matches_key
from recoverlake.operators.kpis import money_sum
from recoverlake.session import dealt
from recoverlake.sources.raw import ORDER_COLS
from recoverlake.sources.schemas import MONEY_COLUMNS

KEY = "account_id"

#: Measures of the dashboard and their types.
MEASURES = {"placed": MONEY_SUM, "contacts": "bigint", "promises": "bigint", "kept": "bigint", "cash": MONEY_SUM}


def collections_dashboard_cube(accounts, activities, ptps, payments, settlements, debtors) -> DataFrame:
    """Book, contact, promise and cash figures for every mix of month, region and debt age bucket.

    ``by_month``, ``by_region`` and ``by_bucket`` tell a total from a group whose value is missing: both
    have null in that column. Rows of a table count in the month of their own date.

    All five tables are first summed per account and month, so that only these sums meet the
    accounts, and the eight grouping sets are built from the sums of the finest one.
    """
    def facts(df: DataFrame, day: str, **values: Column) -> DataFrame:
        return df.groupBy(KEY, month_key(day).alias("month")).agg(
            *((values[m] if m in values else F.lit(0)).cast(t).alias(m) for m, t in MEASURES.items()))

    rows = F.count(F.lit(1))
    found = reduce(DataFrame.unionByName, [
        facts(accounts, "placement_date", placed=money_sum("original_balance")),
        facts(activities, "activity_date", contacts=rows),
        facts(ptps, "created_date", promises=rows, kept=F.count_if(F.col("status") == "kept")),
        facts(payments, "payment_date", cash=money_sum("amount")),
        facts(settlements, "settlement_date", cash=money_sum("settled_amount"))])
    sums = [F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()]
    attributes = with_debtor(accounts, debtors, ["region"]).select(
        F.col(KEY).alias("_key"), norm_label("region").alias("region"), "debt_age_bucket")
    per_account = dealt(found, KEY).groupBy(KEY, "month").agg(*sums)
    cells = matches_key(per_account, attributes, "inner").groupBy(
        "month", "region", "debt_age_bucket").agg(*sums)
    split = {"by_month": "month", "by_region": "region", "by_bucket": "debt_age_bucket"}
    return cells.cube(*split.values()).agg(*((F.grouping(c) == 0).alias(name) for name, c in split.items()), *sums).select(
        *split, *split.values(), *MEASURES)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def aged_book_month_end(accounts: DataFrame, payments: DataFrame, settlements: DataFrame,
                        first: dt.date = dt.date(2024, 1, 31), last: dt.date = dt.date(2026, 5, 31)) -> DataFrame:
    """Open accounts and their outstanding balance per debt age bucket at every month end.

    An account's balance is its original balance less the payments dated by then, and 0 from its first dated
    settlement on. Months run from that of ``first`` to that of ``last``.

    Accounts are not repeated for each month. Each gives its changes: the months in which it is placed, pays,
    is settled or passes to an older bucket. A bucket's figures are running sums of the changes into and out of it.
    """
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    placed = F.col("placement_date")
    # the first month end on which the account is older than the bucket below
    steps = [placed, *(F.date_add(placed, upper + 1) for upper, _ in BUCKET_LABELS if upper is not None)]
    opened = accounts.where(placed.isNotNull()).select(
        F.col(KEY).alias("_key"), "original_balance", "placement_date", F.greatest(_month_number(placed), F.lit(start)).alias("_from"))
    turns = accounts.where(placed.isNotNull()).select(KEY, F.explode(F.array(*map(_month_number, steps))).alias("_month"))
    zero, one = F.lit(0).cast("decimal(28,2)"), F.lit(0)
    points = reduce(DataFrame.unionByName, [
        turns.select(KEY, "_month", zero.alias("_paid"), one.alias("_settled")),
        payments.where("payment_date is not null").groupBy(KEY, _month_number(F.col("payment_date")).alias("_month")).agg(
            money_sum("amount").alias("_paid"), F.max(one).alias("_settled")),
        settlements.where("settlement_date is not null").groupBy(KEY).agg(
            F.min(_month_number(F.col("settlement_date"))).alias("_month"), F.max(zero).alias("_paid"), F.lit(1).alias("_settled"))])
    dated = points.join(opened, points[KEY].eqNullSafe(opened["_key"])).groupBy(
        KEY, F.greatest("_month", "_from").alias("_month"), "placement_date", "original_balance").agg(
        F.sum("_paid").alias("_paid"), F.max("_settled").alias("_settled")).where(F.col("_month") <= end)
    line = Window.partitionBy(KEY).orderBy("_month")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    left = F.when(F.max("_settled").over(so_far) == 0, F.col("original_balance") - F.sum("_paid").over(so_far)).otherwise(0)
    month_end = F.last_day(F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)))
    state = dated.withColumn("_now", F.struct(
        debt_age_bucket(F.datediff(month_end, placed)).alias("bucket"), F.greatest(left, zero).cast(MONEY_SUM).alias("open")))
    state = state.withColumn("_before", F.lag("_now").over(line))
    moves = state.select("_month", F.explode(F.array(
        F.struct("_now.bucket", F.lit(1).alias("n"), F.col("_now.open").alias("open")),
        F.struct("_before.bucket", F.lit(-1).alias("n"), (-F.col("_before.open")).cast(MONEY_SUM).alias("open")))).alias("_move"))
    moves = moves.where("_move.open != 0").groupBy("_month", F.col("_move.bucket").alias("debt_age_bucket")).agg(
        F.sum("_move.n").alias("_n"), F.sum("_move.open").alias("_open"))
    months = accounts.sparkSession.range(start, end + 1).select(F.col("id").cast("int").alias("_month")).withColumn(
        "debt_age_bucket", F.explode(F.array(*(F.lit(label) for _, label in BUCKET_LABELS))))
    running = Window.partitionBy("debt_age_bucket").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    out = months.join(moves, ["_month", "debt_age_bucket"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1).alias("month"), "debt_age_bucket",
        F.sum("_n").over(running).cast("bigint").alias("accounts"), F.sum("_open").over(running).cast(MONEY_SUM).alias("outstanding"))
    return out.where("accounts > 0")


def account_version_history(accounts: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Every version of an account that was sent, in input order, with the change of its balance.

    ``accounts`` are raw rows with their input order. Rows without an id or without an original
    balance above 0 are left out. Rows of an account that follow each other with equal values are one version; a value
    that comes back later is a new one.

    The input is taken in stretches of ``stretch`` rows of a file. Versions are found within each, then the few
    first and last versions of an account's stretches are compared, so an account with very many rows takes many tasks.
    """
    kept = accounts.where(above_zero("original_balance") & F.col(KEY).isNotNull())
    values = [money(c).alias(c) if c in MONEY_COLUMNS["accounts"] else F.col(c) for c in accounts.columns if c not in ORDER_COLS]
    rows = kept.select(*ORDER_COLS, F.struct(*values).alias("v"), KEY,
                       F.struct("_src_file", "_src_block", F.floor(F.col("_src_row") / stretch).alias("part")).alias("_part"))
    own = Window.partitionBy(KEY, "_part").orderBy(*ORDER_COLS)
    starts = rows.withColumn("_before", F.lag("v").over(own)).where(~F.col("v").eqNullSafe(F.col("_before"))).withColumns(
        {"_rank": F.row_number().over(own), "_later": F.lead("_src_row").over(own)})
    order = F.struct(*ORDER_COLS)
    parts = starts.groupBy(KEY, "_part").agg(F.min_by("v", order).alias("_first"), F.max_by("v", order).alias("_last"), F.count("*").alias("_n"))
    line = Window.partitionBy(KEY).orderBy("_part")
    parts = parts.withColumn("_earlier", F.lag("_last").over(line))
    parts = parts.withColumn("_same", F.col("_first").eqNullSafe(F.col("_earlier")).cast("int"))
    new = F.col("_n") - F.col("_same")
    later = line.rowsBetween(1, Window.unboundedFollowing)
    parts = parts.select(F.col(KEY).alias("_key"), F.col("_part").alias("_of"), "_earlier", "_same",
                         (F.coalesce(F.sum(new).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_same")).alias("_offset"),
                         (F.coalesce(F.sum(new).over(later), F.lit(0)) == 0).alias("_final"))
    j = starts.join(parts, (starts[KEY] == parts["_key"]) & (starts["_part"] == parts["_of"])).where("_rank > _same")
    previous = F.when(F.col("_rank") == 1, F.col("_earlier.current_balance")).otherwise(F.col("_before.current_balance"))
    return j.select(
        KEY, (F.col("_rank") + F.col("_offset")).cast("int").alias("version"), "v.original_balance", "v.current_balance", "v.status",
        "v.assigned_agent", (F.col("v.current_balance") - previous).cast("decimal(18,2)").alias("balance_change"),
        (F.col("_later").isNull() & F.col("_final")).alias("is_latest"))
