"""No task and no driver holds a whole account or all account keys."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import analytics, book, cleanse, timeline
from recoverlake.plans import refresh
from recoverlake.session import stored
from recoverlake.sources.schemas import CLEANSED_TABLES
from tests.helpers import D, raw_tables


@pytest.fixture(scope="module")
def raw(spark):
    """One account with many attempts, made up for the test."""
    attempts = [(f"T{i}", "A1", D(2024, 1, 1 + i % 20), "call", "wrong_number") for i in range(400)]
    return raw_tables(spark, accounts=([("A1", 10.0), ("A1", 12.0), (None, 5.0), ("A2", -1.0)], ["account_id", "original_balance"]),
                      collection_activities=(attempts, ["activity_id", "account_id", "activity_date", "channel", "outcome"]))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_keys_are_hashed_in_tasks_not_broadcast(raw):
    silver = cleanse.SilverTables.cleanse(raw)
    found = [silver.activities, silver.payments, *cleanse.rejected_rows(raw, silver.keys).values()]
    for text in map(plan, found):
        assert "ShuffledHashJoin" in text and "Broadcast" not in text and "SortMergeJoin" not in text


def test_keys_are_those_of_the_clean_accounts(raw):
    silver = cleanse.SilverTables.cleanse(raw)
    assert {r[0] for r in silver.keys.collect()} == {r[0] for r in silver.accounts.select("account_id").collect()} == {"A1", None}
    assert silver.keys.count() == 2


def test_attempts_of_one_account_are_reduced_in_many_tasks(spark, raw):
    activities = cleanse.SilverTables.cleanse(raw).activities
    found = timeline.distinct_attempts(activities, "account_id")
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in per_task) == 400
    for df in (timeline.latest_contact_by_day(activities), analytics.most_contacted_accounts(activities)):
        assert "hashpartitioning(activity_id" in plan(df) and "REPARTITION_BY_NUM" in plan(df)


def test_refresh_tells_orphans_apart_without_shuffling_whole_tables(spark, raw):
    unknown = stored(cleanse.unknown_keys([raw.collection_activities, raw.payments], cleanse.valid_keys(raw.accounts)), "unknown")
    clean = cleanse.silver_child(raw.collection_activities, "collection_activities", None, cleanse.run_timestamp(), unknown)
    rejected = cleanse.rejected_rows(raw, None, unknown)["collection_activities"]
    assert clean.count() == 400 and rejected.count() == 0
    for df in (clean, rejected):
        assert "Exchange hashpartitioning" not in plan(df)


def test_id_lists_above_the_byte_limit_do_not_shuffle_whole_tables(spark, raw, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        run = refresh.RefreshRun(spark, tempfile.mkdtemp(prefix="recoverlake-lists-"), dt.datetime(2026, 6, 1))
        written = {}
        write = refresh.RefreshRun.write_many
        monkeypatch.setattr(refresh.RefreshRun, "write_many", lambda self, items: written.update(
            {table: plan(df) for df, _, table in items}) or write(self, items))
        refresh.write_silver(run, raw, CLEANSED_TABLES[1:])
        written |= {table: plan(df) for df, _, table in refresh.rejected_items(run, raw)}
    finally:
        spark.conf.set(limit, before)
    for table in CLEANSED_TABLES[1:]:
        for name in (refresh.SILVER_NAMES[table], f"{table}_rejected"):
            assert "BroadcastHashJoin" in written[name] and "Exchange hashpartitioning" not in written[name], name


def test_dashboard_sums_meet_accounts_without_sorting(raw):
    silver = cleanse.SilverTables.cleanse(raw)
    cube = book.collections_dashboard_cube(silver.accounts, silver.activities, silver.ptps, silver.payments, silver.settlements, raw.debtors)
    text = plan(cube)
    assert not [line for line in text.splitlines() if "SortMergeJoin" in line and "account_id" in line]
    assert "REPARTITION_BY_NUM" in text
    assert cube.where("not by_month and not by_region and not by_bucket").first()["contacts"] == 400


def test_only_accounts_that_may_be_rejected_are_shuffled(spark):
    """Made-up accounts: repeated, without an id, without a valid balance."""
    rows = [("A1", 10.0, "DBT1"), ("A1", 12.0, "DBT2"), ("A1", -3.0, "DBT3"), (None, 5.0, "DBT4"), (None, 6.0, "DBT5"), ("A2", None, "DBT6"), ("A3", 7.0, "DBT7")]
    raw = raw_tables(spark, accounts=(rows, ["account_id", "original_balance", "debtor_id"]))
    repeated = stored(cleanse.repeated_keys(raw.accounts), "repeated")
    assert {r[0] for r in repeated.collect()} == {"A1", None}
    keys = cleanse.valid_keys(raw.accounts)
    rejected = cleanse.rejected_rows(raw, None, keys.limit(0), repeated)["accounts"]
    expected = {("DBT2", "duplicate_key"), ("DBT3", "bad_amount"), ("DBT5", "duplicate_key"), ("DBT6", "bad_amount")}
    for df in (rejected, cleanse.rejected_rows(raw, keys)["accounts"]):
        assert sorted((r["debtor_id"], r["reject_reason"]) for r in df.collect()) == sorted(expected)
    text = plan(rejected)
    assert text.index("Exchange hashpartitioning") < text.index("_again")  # the plan reads from the last step to the first


def test_attempts_are_counted_per_day_where_their_copies_are_removed(spark):
    """Made-up attempts: four on two days, one of them sent twice, and one without an account."""
    rows = [("T1", "A1", D(2024, 1, 1)), ("T1", "A1", D(2024, 1, 1)), ("T2", "A1", D(2024, 1, 1)), ("T3", "A1", D(2024, 1, 7)),
            ("T4", "A1", D(2024, 1, 7)), ("T5", None, D(2024, 1, 1))]
    attempts = raw_tables(spark, collection_activities=(rows, ["activity_id", "account_id", "activity_date"])).collection_activities
    found = timeline.contact_frequency_breach(attempts)
    dealt = [line for line in plan(found).splitlines() if "Exchange" in line and "activity_date" in line]
    assert len(dealt) == 1 and "REPARTITION_BY_NUM" in dealt[0]
    assert [tuple(r) for r in found.collect()] == [("A1", D(2024, 1, 1), 4)]


def test_account_sums_meet_accounts_in_all_partitions(spark):
    """Made-up payments of an account without an id and of one whose id is empty."""
    raw = raw_tables(spark, accounts=([("", 10.0), (None, 5.0), ("A1", 7.0)], ["account_id", "original_balance"]),
                     payments=([("P1", "", 1.0), ("P2", None, 2.0), ("P3", None, 2.0)], ["payment_id", "account_id", "amount"]))
    s = cleanse.SilverTables.cleanse(raw)
    facts = analytics.account_facts(s.accounts, s.activities, s.ptps, s.payments, s.settlements)
    assert {r["account_id"]: float(r["paid"]) for r in facts.collect()} == {"": 1.0, None: 4.0, "A1": 0.0}
    assert "REPARTITION_BY_NUM" in plan(facts)
