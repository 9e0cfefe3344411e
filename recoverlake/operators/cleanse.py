"""Silver-layer cleansing: amount checks, keep-first deduplication and
orphan rejection, plus the reports that explain what was rejected.

Rules, in the order they apply:

* accounts: a row whose ``original_balance`` is null, NaN or not above zero
  is rejected first; of the remaining rows, the first per ``account_id`` in
  input order wins (all null ids form one key). The filter runs before the
  deduplication, so the first *valid* row wins.
* children (activities, promises, payments, settlements): a row survives
  only if its ``account_id`` equals a clean account id, where a missing id
  equals a missing id; promises, payments and settlements must also carry an
  amount above zero. Children are never deduplicated.

All joins against clean account keys are null-safe equi-joins that hash the
keys, a part of them in each task. The keys grow with the book, so they never pass
through the driver as a broadcast would, and the child rows stream past them
unsorted, so an account with very many rows takes no more memory than others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import money, nan_to_null, round_half_even
from recoverlake.sources.raw import ORDER_COLS, RawTables
from recoverlake.sources.schemas import AMOUNT_COLUMNS, MONEY_COLUMNS

KEY = "account_id"

#: Ids up to which a stored list is broadcast, at some 100 bytes of memory each.
BROADCAST_IDS = 1_500_000


def run_timestamp(run_ts: dt.datetime | None = None) -> Column:
    """One ingest time for a whole run, as a timestamp literal. A time without a zone is in UTC."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    # with its zone, so that Spark does not take it for the local time of this machine
    return F.lit(ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def positive(c: str) -> Column:
    """True when the amount is above zero; null and NaN are false."""
    return F.coalesce(nan_to_null(F.col(c)) > F.lit(0), F.lit(False))


def above_zero(c: str) -> Column:
    """Filter form of :func:`positive`: ``c > 0 AND NOT isnan(c)``.

    A null amount makes the predicate null, which a filter drops, and the
    plain comparison can be pushed to the Parquet reader."""
    return (F.col(c) > F.lit(0)) & ~F.isnan(F.col(c))


def cast_money(df: DataFrame, table: str) -> DataFrame:
    """Cast the table's money columns to decimal(18,2), NaN as null."""
    cols = MONEY_COLUMNS.get(table, [])
    return df.withColumns({c: money(c) for c in cols if c in df.columns})


def keep_first(df: DataFrame, key: str = KEY, order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the first in input order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key repeated millions of times sends one row per
    input partition across the network.
    """
    order = order or ORDER_COLS
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def recovery_fraction(original: str = "original_balance", current: str = "current_balance") -> Column:
    """(original - current) / original in double, rounded half-to-even to 4
    places; null when current is missing, negative when it grew."""
    o = nan_to_null(F.col(original)).cast("double")
    c = nan_to_null(F.col(current)).cast("double")
    return round_half_even(F.try_divide(o - c, o), 4)


def account_keys(accounts_clean: DataFrame) -> DataFrame:
    """The clean account ids, one column ``_key`` (unique by construction)."""
    return accounts_clean.select(F.col(KEY).alias("_key"))


def valid_keys(accounts: DataFrame) -> DataFrame:
    """The ids that :func:`silver_accounts` keeps of raw accounts, as :func:`account_keys`
    gives them: those with a valid row, whichever of its rows comes first."""
    return accounts.where(above_zero("original_balance")).select(F.col(KEY).alias("_key")).distinct()


def matches_key(child: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Join on account id (semi by default) where a missing id equals itself."""
    return child.join(keys.hint("shuffle_hash"), child[KEY].eqNullSafe(keys["_key"]), how)


def unknown_keys(children: list[DataFrame], keys: DataFrame) -> DataFrame:
    """The account ids in ``children`` that are no clean account's, one column ``_key``.

    Stored, this short list lets Spark tell clean rows from orphans without shuffling
    whole tables: see ``unknown`` of :func:`silver_child` and :func:`rejected_rows`."""
    ids = reduce(DataFrame.unionByName, [c.select(KEY) for c in children]).distinct()
    return matches_key(ids, keys, "left_anti").select(F.col(KEY).alias("_key"))


def repeated_keys(accounts: DataFrame) -> DataFrame:
    """The ids with more than one valid row in raw ``accounts``, one column ``_key``.

    Only their rows can be repeats: see ``repeated`` of :func:`rejected_rows`."""
    valid = accounts.where(above_zero("original_balance")).groupBy(F.col(KEY).alias("_key"))
    return valid.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key")


def id_list(ids: DataFrame) -> DataFrame:
    """The stored ``ids`` of :func:`unknown_keys` or :func:`repeated_keys`, ready to be joined.

    They are few beside the rows they are joined with. Spark's own limit for broadcasts
    goes by bytes; just above it, every whole table would be shuffled and sorted."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def silver_accounts(accounts: DataFrame, ingested_ts: Column) -> DataFrame:
    """Cleanse raw accounts: reject bad balances, keep the first valid row
    per account id, add ``recovery_pct`` and the ingest time."""
    valid = accounts.where(above_zero("original_balance"))
    first = keep_first(valid)
    base = [c for c in accounts.columns if c not in ORDER_COLS and c != "_ingested_ts"]
    out = first.select(
        *[money(c).alias(c) if c in MONEY_COLUMNS["accounts"] else F.col(c) for c in base],
        recovery_fraction().alias("recovery_pct"),
        ingested_ts.alias("_ingested_ts"),
    )
    return out


def silver_child(child: DataFrame, table: str, keys: DataFrame | None, ingested_ts: Column,
                 unknown: DataFrame | None = None) -> DataFrame:
    """Cleanse a child table: keep rows of a clean account whose amount (if
    the table has one) is above zero. No deduplication, no fan-out.

    Clean accounts are given by their ``keys``, or by the ``unknown`` ids that are not theirs."""
    amount = AMOUNT_COLUMNS.get(table)
    if amount:
        child = child.where(above_zero(amount))
    if unknown is None:
        kept = matches_key(child, keys)
    else:
        kept = child.join(unknown, child[KEY].eqNullSafe(unknown["_key"]), "left_anti")
    base = [c for c in child.columns if c not in ORDER_COLS and c != "_ingested_ts"]
    kept = kept.select(*base)
    return cast_money(kept, table).withColumn("_ingested_ts", ingested_ts)


@dataclass
class SilverTables:
    """The five silver tables of one run, as lazy DataFrames."""

    accounts: DataFrame
    collection_activities: DataFrame
    ptps: DataFrame
    payments: DataFrame
    settlements: DataFrame
    keys: DataFrame = field(repr=False)

    @classmethod
    def cleanse(cls, raw: RawTables, run_ts: dt.datetime | None = None) -> "SilverTables":
        ts = run_timestamp(run_ts)
        accounts = silver_accounts(raw.accounts, ts)
        keys = valid_keys(raw.accounts)
        children = {t: silver_child(raw.get(t), t, keys, ts)
                    for t in ["collection_activities", "ptps", "payments", "settlements"]}
        return cls(accounts=accounts, keys=keys, **children)

    @classmethod
    def from_frames(cls, accounts, collection_activities, ptps, payments, settlements) -> "SilverTables":
        """Wrap silver tables that were already written and read back."""
        return cls(accounts=accounts, collection_activities=collection_activities, ptps=ptps,
                   payments=payments, settlements=settlements, keys=account_keys(accounts))

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    @property
    def activities(self) -> DataFrame:
        return self.collection_activities


def reject_counts(raw: RawTables, silver: SilverTables) -> DataFrame:
    """Clean and rejected rows per cleansed table, in one pass.

    Input and clean rows are tagged and unioned, then summed per table, so no
    join or driver-side count is involved and column pruning reads no data
    columns at all.
    """
    parts = []
    for t in ["accounts", "collection_activities", "ptps", "payments", "settlements"]:
        parts.append(raw.get(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("_in"),
                                       F.lit(0).alias("_clean")))
        parts.append(silver.get(t).select(F.lit(t).alias("table_name"), F.lit(0).alias("_in"),
                                          F.lit(1).alias("_clean")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    agg = tagged.groupBy("table_name").agg(F.sum("_in").alias("_in"), F.sum("_clean").alias("clean_rows"))
    return agg.select(
        "table_name",
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        (F.col("_in") - F.col("clean_rows")).cast("bigint").alias("rejected_rows"),
    )


def first_order_per_key(valid_accounts: DataFrame) -> DataFrame:
    """Smallest input position per account id, as a hash aggregate (partial
    aggregation before the shuffle keeps hot keys cheap)."""
    return valid_accounts.groupBy(F.col(KEY).alias("_key")).agg(
        F.min(F.struct(*ORDER_COLS)).alias("_first"))


def rejected_rows(raw: RawTables, keys: DataFrame | None, unknown: DataFrame | None = None,
                  repeated: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per cleansed table, every rejected input row with the first rule it failed.

    ``keys`` are the clean account ids (see :func:`account_keys`); the ``unknown`` ids
    (see :func:`unknown_keys`) can take their place. With the ``repeated`` ids (see
    :func:`repeated_keys`) only accounts that may be rejected are shuffled. A row keeps all
    its columns and types, so it can be mended and sent again; ``reject_reason``
    is ``bad_amount``, ``duplicate_key`` (accounts) or ``orphan`` (children,
    checked before the amount).
    """
    acc = raw.accounts
    valid_flag = positive("original_balance")
    if repeated is not None:
        again = repeated.select(F.col("_key"), F.lit(True).alias("_again"))
        acc = (acc.join(again, acc[KEY].eqNullSafe(again["_key"]), "left")
               .where(~valid_flag | F.col("_again")).select(*acc.columns))
    firsts = first_order_per_key(acc.where(valid_flag))
    joined = matches_key(acc, firsts, "left")
    reason = (F.when(~valid_flag, F.lit("bad_amount"))
              .when(F.struct(*ORDER_COLS) != F.col("_first"), F.lit("duplicate_key")))
    out = {"accounts": joined.withColumn("reject_reason", reason)}
    listed = (keys if unknown is None else unknown).select(F.col("_key"), F.lit(True).alias("_hit"))
    for t in ["collection_activities", "ptps", "payments", "settlements"]:
        child = raw.get(t)
        if unknown is None:
            joined, orphan = matches_key(child, listed, "left"), F.col("_hit").isNull()
        else:
            joined, orphan = child.join(listed, child[KEY].eqNullSafe(listed["_key"]), "left"), F.col("_hit").isNotNull()
        reason = F.when(orphan, F.lit("orphan"))
        amount = AMOUNT_COLUMNS.get(t)
        if amount:
            reason = reason.when(~positive(amount), F.lit("bad_amount"))
        out[t] = joined.withColumn("reject_reason", reason)
    return {t: df.where("reject_reason is not null").select(*raw.plain(t).columns, "reject_reason")
            for t, df in out.items()}


def quarantine(rejected: dict[str, DataFrame]) -> DataFrame:
    """One list of the rows that :func:`rejected_rows` found: ``table_name``,
    ``record_id`` (the row's first column), ``account_id`` and ``reason``."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col(df.columns[0]).cast("string").alias("record_id"),
                  KEY, F.col("reject_reason").alias("reason"))
        for t, df in rejected.items()])


def orphan_references(raw: RawTables, silver: SilverTables) -> DataFrame:
    """Account ids referenced by child tables but missing from clean
    accounts, with rows and first date per table. Amounts are not checked."""
    from recoverlake.sources.schemas import DATE_COLUMNS

    parts = []
    for t, date_col in DATE_COLUMNS.items():
        parts.append(raw.get(t).select(F.lit(t).alias("table_name"), F.col(KEY),
                                       F.col(date_col).alias("_d")))
    refs = parts[0]
    for p in parts[1:]:
        refs = refs.unionByName(p)
    orphans = matches_key(refs, silver.keys, "left_anti")
    return orphans.groupBy("table_name", KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("_d").alias("first_seen"))
