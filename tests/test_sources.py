"""Headed CSV feeds: columns bind by header name, missing-value tokens become
null, undeclared columns pass through as text, and input order survives
across files for keep-first. The rows below are made up for the test."""

import datetime as dt
import os
import tempfile
import time

from recoverlake.operators import cleanse
from recoverlake.operators.cleanse import run_timestamp
from recoverlake.sources.raw import read_csv_table

HEADER = "status,account_id,original_balance,current_balance,original_creditor,extra_note,placement_date\n"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(HEADER + "".join(lines))


def test_bind_by_name_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="recoverlake-csv-") + "/accounts.csv"
    _write(folder, "part-0.csv", [
        'active,A1,1000.00,400.00,"Acme, Loans",keep me,2025-01-02\n',
        "legal,A2,NA,NaN,Acme Loans,,2025-01-03\n",
        "active,A3,,null,None,x,N/A\n",
    ])
    df = read_csv_table(spark, folder, "accounts")
    types = dict(df.dtypes)
    assert types["original_balance"] == "double" and types["placement_date"] == "date"
    assert types["extra_note"] == "string"
    rows = {r.account_id: r for r in df.collect()}
    assert rows["A1"].original_creditor == "Acme, Loans" and rows["A1"].original_balance == 1000.0
    assert rows["A2"].original_balance is None and rows["A2"].current_balance is None
    assert rows["A3"].original_creditor is None and rows["A3"].placement_date is None
    assert rows["A1"].extra_note == "keep me"


def test_keep_first_across_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="recoverlake-csv-") + "/accounts.csv"
    _write(folder, "part-0.csv", ["active,A1,0,0,C,,2025-01-01\n", "active,A1,100,10,C,,2025-01-01\n"])
    _write(folder, "part-1.csv", ["legal,A1,900,90,C,,2025-01-01\n", "legal,A2,50,5,C,,2025-01-01\n"])
    df = read_csv_table(spark, folder, "accounts")
    clean = {r.account_id: r for r in cleanse.silver_accounts(df, cleanse.run_timestamp()).collect()}
    assert float(clean["A1"].original_balance) == 100.0 and clean["A1"].status == "active"
    assert float(clean["A2"].original_balance) == 50.0


def test_ingest_time_is_utc_wherever_the_run_starts(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamp = run_timestamp(dt.datetime(2026, 6, 1, 12))
        aware = run_timestamp(dt.datetime(2026, 6, 1, 14, tzinfo=dt.timezone(dt.timedelta(hours=2))))
        texts = spark.range(1).select(stamp.cast("string"), aware.cast("string"))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(texts.first()) == ("2026-06-01 12:00:00", "2026-06-01 12:00:00")
