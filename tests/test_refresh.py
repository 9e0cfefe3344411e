"""The layered refresh: reruns replace, a stopped run resumes to the same
layers, and the command line runs end to end."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recoverlake.operators import cleanse
from recoverlake.plans import refresh
from recoverlake.plans.cli import main as cli_main
from recoverlake.plans.context import load_raw, load_silver
from recoverlake.sources.raw import read_table, with_declared_types
from recoverlake.sources.schemas import TABLES
from recoverlake.sources.sinks import read_csv_report, write_csv_report
from recoverlake.testing import spark_rows


def _counts(spark, out):
    return {(r.layer, r.table_name): r.rows for r in refresh.layer_counts(spark, out).collect()}


@pytest.fixture(scope="module")
def uninterrupted(spark, sf_small):
    out = tempfile.mkdtemp(prefix="recoverlake-refresh-")
    report = refresh.full_refresh(spark, sf_small, out)
    return out, {(r.metric, r.item): r.value for r in report.collect()}


def test_report_matches_silver(spark, sf_small, uninterrupted):
    _, report = uninterrupted
    silver = load_silver(spark, sf_small)
    assert report[("clean_rows", "accounts")] == silver.accounts.count()
    assert report[("rows_ingested", "accounts")] == spark.read.parquet(f"{sf_small}/accounts.parquet").count()
    assert len([k for k in report if k[0] == "top_agent_recovered"]) == 5


def test_rerun_replaces_layers(spark, sf_small, uninterrupted):
    out, _ = uninterrupted
    before = _counts(spark, out)
    gold_before = spark_rows(spark.read.parquet(f"{refresh.current_root(spark, out)}/gold/monthly_cash_collected"))
    refresh.full_refresh(spark, sf_small, out)
    assert _counts(spark, out) == before
    assert spark_rows(spark.read.parquet(f"{refresh.current_root(spark, out)}/gold/monthly_cash_collected")) == gold_before


@pytest.mark.parametrize("stop_after", [3, 7, 12])
def test_restart_after_stop(spark, sf_small, uninterrupted, stop_after):
    want = _counts(spark, uninterrupted[0])
    out = tempfile.mkdtemp(prefix="recoverlake-restart-")
    got = {(r.layer, r.table_name): r.rows
           for r in refresh.restart_drill(spark, sf_small, out, stop_after=stop_after).collect()}
    assert got == want
    a = spark_rows(spark.read.parquet(f"{refresh.current_root(spark, out)}/gold/agent_performance_leaderboard"))
    b = spark_rows(spark.read.parquet(f"{refresh.current_root(spark, uninterrupted[0])}/gold/agent_performance_leaderboard"))
    assert a == b


def test_bronze_keeps_rows_and_one_timestamp(spark, sf_small, uninterrupted):
    out, _ = uninterrupted
    bronze = spark.read.parquet(f"{refresh.current_root(spark, out)}/bronze/payments")
    assert bronze.select("_ingested_ts").distinct().count() == 1
    raw = spark.read.parquet(f"{sf_small}/payments.parquet")
    assert spark_rows(bronze.select(*raw.columns)) == spark_rows(raw)


def test_cli_runs(spark, sf_small, capsys):
    out = tempfile.mkdtemp(prefix="recoverlake-cli-")
    cli_main(["--input", sf_small, "--output", out, "--run-ts", "2026-06-01T02:00:00"])
    printed = capsys.readouterr().out
    assert "total_cash_collected" in printed
    assert spark.read.parquet(f"{refresh.current_root(spark, out)}/gold/ptp_status_summary").agg(F.sum("count")).first()[0] > 0


def test_csv_feeds_give_the_same_gold(spark, sf_small, uninterrupted):
    """The sample tables rewritten as headed CSV feeds refresh to the same gold."""
    feeds = tempfile.mkdtemp(prefix="recoverlake-csvfeeds-")
    for t in TABLES:
        (spark.read.parquet(f"{sf_small}/{t}.parquet").coalesce(1).write
         .option("header", True).option("escape", '"').csv(f"{feeds}/{t}.csv"))
    out = tempfile.mkdtemp(prefix="recoverlake-csvrefresh-")
    refresh.full_refresh(spark, feeds, out, fmt="csv")
    for name in refresh.GOLD_TABLES:
        a = spark_rows(spark.read.parquet(f"{refresh.current_root(spark, out)}/gold/{name}"))
        b = spark_rows(spark.read.parquet(f"{refresh.current_root(spark, uninterrupted[0])}/gold/{name}"))
        assert a == b, name


def test_stopped_run_stays_hidden_and_new_input_counts(spark, sf_small):
    """Readers keep the last whole version; a rerun of a finished time reads its input anew."""
    feeds, out = tempfile.mkdtemp(prefix="recoverlake-feeds-"), tempfile.mkdtemp(prefix="recoverlake-versions-")
    run_ts = dt.datetime(2026, 6, 1, 2)
    for t in TABLES:
        spark.read.parquet(f"{sf_small}/{t}.parquet").write.parquet(f"{feeds}/{t}.parquet")
    refresh.full_refresh(spark, feeds, out, run_ts=run_ts)
    before, first = _counts(spark, out), refresh.current_root(spark, out)
    spark.read.parquet(f"{sf_small}/payments.parquet").write.mode("append").parquet(f"{feeds}/payments.parquet")
    with pytest.raises(refresh.StopRequested):
        refresh.full_refresh(spark, feeds, out, run_ts=run_ts, stop_after=9)
    assert refresh.current_root(spark, out) == first and _counts(spark, out) == before
    refresh.full_refresh(spark, feeds, out, run_ts=run_ts)
    assert refresh.current_root(spark, out) != first
    assert _counts(spark, out)[("bronze", "payments")] == 2 * before[("bronze", "payments")]


def test_csv_bronze_keeps_the_text(spark, tmp_path):
    """Made-up accounts: bronze holds what was sent, silver the typed value."""
    (tmp_path / "accounts.csv").write_text(
        "account_id,original_balance,current_balance\nA1,0100.50,NA\nA2,unknown,5\n")
    text = read_table(spark, str(tmp_path), "accounts", fmt="csv_text")
    assert [r.original_balance for r in text.orderBy("account_id").collect()] == ["0100.50", "unknown"]
    typed = with_declared_types(text, "accounts").orderBy("account_id").collect()
    assert [(r.original_balance, r.current_balance) for r in typed] == [(100.5, None), (None, 5.0)]


def test_gold_as_csv(spark, sf_small):
    out = tempfile.mkdtemp(prefix="recoverlake-cli-csv-")
    cli_main(["--input", sf_small, "--output", out, "--gold-format", "csv"])
    root = refresh.current_root(spark, out)
    for name, df in refresh.read_gold_csv(spark, out).items():
        assert spark_rows(df) == spark_rows(spark.read.parquet(f"{root}/gold/{name}")), name


def test_csv_report_keeps_odd_texts(spark, tmp_path):
    """Made-up labels with white space, quotes, line breaks, an empty and a missing one."""
    rows = [(" a ", 1), ("b,\"c\"", 2), ("d\ne\r\nf", 3), ("", 4), (None, 5), ("Zoë", 6), ("g\rh", 7)]
    write_csv_report(spark.createDataFrame(rows, "label string, n int"), str(tmp_path / "r"))
    back = read_csv_report(spark, str(tmp_path / "r"), "label string, n int")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_rejected_rows_can_be_sent_again(spark, sf_small):
    """Clean and rejected payments together are the feed, unchanged."""
    raw = load_raw(spark, sf_small)
    rejected = cleanse.rejected_rows(raw, load_silver(spark, sf_small).keys)["payments"]
    sent = spark_rows(raw.plain("payments"))
    found = spark_rows(rejected.drop("reject_reason"))
    assert found and not Counter(found) - Counter(sent)
    assert len(found) + load_silver(spark, sf_small).payments.count() == len(sent)
