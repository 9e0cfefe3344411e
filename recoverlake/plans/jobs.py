"""One function per query: ``(spark, root) -> DataFrame``.

``root`` is a folder holding the six raw tables as Parquet. Silver tables are
derived from them in each query, so it always reflects the raw data it was
pointed at. Silver and gold tables, refreshes, models and streams run when called:
they write their tables to a fresh work folder and return what was stored. The
other queries are lazy plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.operators import analytics, approx, book, checks, cleanse, kpis, models, timeline
from recoverlake.plans import refresh
from recoverlake.plans.context import load_raw, load_silver
from recoverlake.session import fresh_work_dir, stored
from recoverlake.sources.raw import RawTables
from recoverlake.sources.sinks import read_csv_report, write_csv_report
from recoverlake.sources.schemas import CLEANSED_TABLES, TABLES

# ---------------------------------------------------------------- silver


def silver_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Clean accounts: good balances, first valid row per id, recovery fraction."""
    return stored(load_silver(spark, root).accounts, "accounts_clean")


def silver_activities(spark: SparkSession, root: str) -> DataFrame:
    """Contact attempts on clean accounts."""
    return stored(load_silver(spark, root).collection_activities, "activities_clean")


def silver_ptps(spark: SparkSession, root: str) -> DataFrame:
    """Promises to pay on clean accounts with a positive promised amount."""
    return stored(load_silver(spark, root).ptps, "ptps_clean")


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments on clean accounts with a positive amount."""
    return stored(load_silver(spark, root).payments, "payments_clean")


def silver_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Settlements on clean accounts with a positive settled amount."""
    return stored(load_silver(spark, root).settlements, "settlements_clean")


def silver_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean and rejected row counts per cleansed table."""
    raw = load_raw(spark, root)
    return cleanse.reject_counts(raw, cleanse.SilverTables.cleanse(raw))


def rejected_rows_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected row with the first rule it failed, listed from one
    quarantine table per source that keeps the rejected rows whole."""
    raw = load_raw(spark, root)
    unknown = cleanse.id_list(stored(cleanse.unknown_keys([raw.get(t) for t in CLEANSED_TABLES[1:]], cleanse.valid_keys(raw.accounts)),
                                     "unknown_accounts"))
    rejected = cleanse.rejected_rows(raw, None, unknown)
    return cleanse.quarantine({t: stored(df, f"{t}_rejected") for t, df in rejected.items()})


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Account ids that child tables reference but clean accounts lack."""
    raw = load_raw(spark, root)
    return cleanse.orphan_references(raw, cleanse.SilverTables.cleanse(raw))


# ---------------------------------------------------------------- gold KPIs


def recovery_by_debt_age_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Recovery by stored debt age bucket."""
    return stored(kpis.recovery_by_debt_age_bucket(load_silver(spark, root).accounts), "recovery_by_debt_age_bucket")


def ptp_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clean promises per stored status."""
    return stored(kpis.ptp_status_summary(load_silver(spark, root).ptps), "ptp_status_summary")


def ptp_kept_rate(spark: SparkSession, root: str) -> DataFrame:
    """Kept share of resolved clean promises."""
    return kpis.ptp_kept_rate(load_silver(spark, root).ptps)


def agent_performance_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Agents ranked by balance recovered on their clean accounts."""
    return stored(kpis.agent_performance_leaderboard(load_silver(spark, root).accounts), "agent_performance_leaderboard")


def top_agents(spark: SparkSession, root: str) -> DataFrame:
    """The five leading agents of the leaderboard."""
    return kpis.top_agents(load_silver(spark, root).accounts, k=5)


def settlement_discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Clean settlements per discount band, all four bands present."""
    return stored(kpis.settlement_discount_analysis(load_silver(spark, root).settlements), "settlement_discount_analysis")


def monthly_payments(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment total per month."""
    return kpis.monthly_payments(load_silver(spark, root).payments)


def monthly_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Clean settled total per month."""
    return kpis.monthly_settlements(load_silver(spark, root).settlements)


def monthly_cash_collected(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payments and settlements side by side with their sum."""
    s = load_silver(spark, root)
    return stored(kpis.monthly_cash_collected(s.payments, s.settlements), "monthly_cash_collected")


def total_cash_collected(spark: SparkSession, root: str) -> DataFrame:
    """Grand total of clean cash collected."""
    s = load_silver(spark, root)
    return kpis.total_cash_collected(s.payments, s.settlements)


# ---------------------------------------------------------------- analytics


def _s(spark: SparkSession, root: str):
    return load_silver(spark, root)


def account_360(spark: SparkSession, root: str) -> DataFrame:
    """One wide summary row per clean account, written as a summary table
    in a fresh work folder and read back."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return stored(analytics.account_360(s.accounts, s.activities, s.ptps, s.payments, s.settlements,
                                        raw.plain("debtors")), "account_360")


def account_cash_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Balances against cash received per clean account."""
    s = _s(spark, root)
    return analytics.account_cash_waterfall(s.accounts, s.payments, s.settlements)


def debtor_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Exposure and cash collected per debtor."""
    s = _s(spark, root)
    return analytics.debtor_exposure(s.accounts, s.payments, s.settlements)


def cash_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Cash collected and book share per assigned agent."""
    s = _s(spark, root)
    return analytics.cash_by_agent(s.accounts, s.payments, s.settlements)


def recovery_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Recovery and cash per debtor region."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return analytics.recovery_by_region(s.accounts, raw.plain("debtors"), s.payments, s.settlements)


def recovery_by_debtor_segment(spark: SparkSession, root: str) -> DataFrame:
    """Recovery per debtor age band and employment status."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return analytics.recovery_by_debtor_segment(s.accounts, raw.plain("debtors"))


def recovery_by_creditor(spark: SparkSession, root: str) -> DataFrame:
    """Recovery per normalised original creditor."""
    return analytics.recovery_by_creditor(_s(spark, root).accounts)


def account_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clean accounts and balances per stored status."""
    return analytics.account_status_distribution(_s(spark, root).accounts)


def ptp_kept_rate_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Kept rate per assigned agent."""
    s = _s(spark, root)
    return analytics.ptp_kept_rate_by_agent(s.ptps, s.accounts)


def discount_effect_on_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Recovery of settled accounts per discount band."""
    s = _s(spark, root)
    return analytics.discount_effect_on_recovery(s.settlements, s.accounts)


def right_party_contact_rate(spark: SparkSession, root: str) -> DataFrame:
    """Right-party contact rate per agent."""
    return analytics.right_party_contact_rate(_s(spark, root).activities)


def agent_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and promises per agent per day."""
    return analytics.agent_activity_daily(_s(spark, root).activities)


def channel_outcome_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Promise and payment conversion per contact channel."""
    return analytics.channel_outcome_conversion(_s(spark, root).activities)


def monthly_activity_volume(spark: SparkSession, root: str) -> DataFrame:
    """Attempts per month and channel."""
    return analytics.monthly_activity_volume(_s(spark, root).activities)


def payment_method_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Payments per month and method."""
    return analytics.payment_method_mix_monthly(_s(spark, root).payments)


def duplicate_payment_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Payments that look captured twice under different ids."""
    return analytics.duplicate_payment_suspects(_s(spark, root).payments)


def most_contacted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most contacted accounts."""
    return analytics.most_contacted_accounts(_s(spark, root).activities, k=20)


def ptp_amount_share(spark: SparkSession, root: str) -> DataFrame:
    """Promise size against the account balance floored at 100."""
    s = _s(spark, root)
    return analytics.ptp_amount_share(s.ptps, s.accounts)


def enrich_activities_with_account(spark: SparkSession, root: str) -> DataFrame:
    """Clean activities with their account's agent and balances."""
    s = _s(spark, root)
    return analytics.enrich_activities_with_account(s.activities, s.accounts)


def settlement_balance_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Settlements whose balance differs from their account's."""
    s = _s(spark, root)
    return analytics.settlement_balance_mismatch(s.settlements, s.accounts)


def settlement_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Settlements whose amount is not balance less discount."""
    return analytics.settlement_amount_check(_s(spark, root).settlements)


def settlement_approvals_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Settlements, discounts and ceiling breaches per approving manager."""
    return analytics.settlement_approvals_by_manager(_s(spark, root).settlements, ceiling=0.7)


def payment_reversals_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Reversed payments on clean accounts per month against clean cash."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return analytics.payment_reversals_monthly(raw.plain("payments"), s.payments, s.keys)


def cash_report_text(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash as rand report text, written as a headed CSV report in a
    fresh work folder and read back."""
    s = _s(spark, root)
    report = analytics.cash_report_text(kpis.monthly_cash_collected(s.payments, s.settlements))
    path = fresh_work_dir(spark, "cash-report") + "/monthly_cash_report"
    write_csv_report(report.coalesce(1), path)
    return read_csv_report(
        spark, path, "month_label string, payments_text string, settlements_text string, total_text string")


def days_to_first_payment(spark: SparkSession, root: str) -> DataFrame:
    """Days from placement to first clean payment per account."""
    s = _s(spark, root)
    return analytics.days_to_first_payment(s.accounts, s.payments)


def placement_cohort_liquidation(spark: SparkSession, root: str) -> DataFrame:
    """Vintage liquidation curve by placement month."""
    s = _s(spark, root)
    return analytics.placement_cohort_liquidation(s.accounts, s.payments, s.settlements)


# ---------------------------------------------------------------- the book over time


def collections_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Placed, contact, promise and cash figures for every mix of month, region and debt age, written as a dashboard table."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return stored(book.collections_dashboard_cube(s.accounts, s.activities, s.ptps, s.payments, s.settlements,
                                                  raw.plain("debtors")), "collections_dashboard")


def aged_book_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Open accounts and outstanding balance per debt age bucket at every month end."""
    s = _s(spark, root)
    return book.aged_book_month_end(s.accounts, s.payments, s.settlements)


def account_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each account that creditors sent, written as a history table."""
    return stored(book.account_version_history(load_raw(spark, root).accounts), "account_history")


# ---------------------------------------------------------------- timelines


def contact_frequency_breach(spark: SparkSession, root: str) -> DataFrame:
    """Accounts contacted more than three times within seven days."""
    return timeline.contact_frequency_breach(_s(spark, root).activities, limit=3, span_days=7)


def account_contact_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Contact sessions per account split by gaps of more than two days."""
    return timeline.account_contact_sessions(_s(spark, root).activities, gap_days=2)


def last_contact_before_payment(spark: SparkSession, root: str) -> DataFrame:
    """Latest contact on or before each clean payment."""
    s = _s(spark, root)
    return timeline.last_contact_before_payment(s.payments, s.activities)


def channel_payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments attributed to the channel of the last contact within 30 days."""
    s = _s(spark, root)
    return timeline.channel_payment_attribution(
        timeline.last_contact_before_payment(s.payments, s.activities), window_days=30)


def broken_promise_followup(spark: SparkSession, root: str) -> DataFrame:
    """Broken promises without a contact in the following seven days."""
    s = _s(spark, root)
    return timeline.broken_promise_followup(s.ptps, s.activities, s.accounts, days=7)


def wrong_number_skip_trace(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with three or more wrong-number attempts."""
    return timeline.wrong_number_skip_trace(_s(spark, root).activities, min_wrong=3)


def ptp_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Promises checked against payments made inside their window."""
    s = _s(spark, root)
    return timeline.ptp_payment_reconciliation(s.ptps, s.payments)


def promise_cure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Broken promises cured by a payment within 30 days, per debt age bucket."""
    s = _s(spark, root)
    return timeline.promise_cure_rate(s.ptps, s.payments, s.accounts, days=30)


def payment_allocation_to_promises(spark: SparkSession, root: str) -> DataFrame:
    """First-in first-out allocation of payments to promises per account."""
    s = _s(spark, root)
    return timeline.payment_allocation_to_promises(s.ptps, s.payments)


def promise_to_cash_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Promises, promised amounts and the cash they brought, per agent and channel that obtained them."""
    s = _s(spark, root)
    return timeline.promise_to_cash_conversion(s.ptps, s.activities, s.payments)


# ---------------------------------------------------------------- checks


def _raw_plain(spark: SparkSession, root: str) -> dict:
    raw = load_raw(spark, root)
    return {t: raw.plain(t) for t in TABLES}


def raw_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables checked against their declared schemas and domains."""
    return checks.raw_schema_validation(_raw_plain(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw table."""
    return checks.data_quality_profile(_raw_plain(spark, root))


def recompute_debt_age(spark: SparkSession, root: str) -> DataFrame:
    """Days overdue and bucket recomputed against 2026-06-01."""
    return checks.recompute_debt_age(_s(spark, root).accounts)


def ptp_due_status(spark: SparkSession, root: str) -> DataFrame:
    """Promise due state against 2026-06-01 and whether the status fits."""
    return checks.ptp_due_status(_s(spark, root).ptps)


# ---------------------------------------------------------------- layered refresh


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the six raw tables in a fresh bronze layer; rows per table."""
    run = refresh.RefreshRun(spark, fresh_work_dir(spark, "bronze"), _now())
    counts = refresh.bronze_ingest(run, RawTables.load(spark, root, ordered=tuple(TABLES)))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_ingested bigint")


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the four silver tables that gold reads, then the five gold tables
    from them; report their row counts and the kept rate."""
    run = refresh.RefreshRun(spark, fresh_work_dir(spark, "gold"), _now())
    refresh.write_silver(run, load_raw(spark, root), ["ptps", "payments", "settlements"])
    counts, rate = refresh.gold_refresh(run, refresh.silver_tables(run))
    return refresh.gold_report(spark, counts, rate)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Raw to bronze to silver to gold in a fresh output folder."""
    return refresh.full_refresh(spark, root, fresh_work_dir(spark, "refresh"), run_ts=_now())


def gold_csv_reports(spark: SparkSession, root: str) -> DataFrame:
    """The five gold tables of a refresh as headed CSV, read back as one row per
    number: its table, the row's first column, the number's column and its value."""
    out = fresh_work_dir(spark, "csv-gold")
    refresh.full_refresh(spark, root, out, run_ts=_now(), gold_format="csv")
    cells = []
    for name, df in refresh.read_gold_csv(spark, out).items():
        key, *numbers = df.columns
        numbers = df.select(F.col(key).alias("row_key"), *(F.col(c).cast("double").alias(c) for c in numbers))
        cells.append(numbers.unpivot("row_key", numbers.columns[1:], "column_name", "value")
                     .select(F.lit(name).alias("table_name"), "row_key", "column_name", "value"))
    return reduce(DataFrame.unionByName, cells)


def refresh_restart_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after its eighth write (mid-silver), resumed with the
    same run time; rows of every table of the three layers afterwards."""
    return refresh.restart_drill(spark, root, fresh_work_dir(spark, "restart"), stop_after=8,
                                 run_ts=_now())


def _now():
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---------------------------------------------------------------- approximate and learned


def approx_accounts_contacted_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts contacted per month."""
    return approx.approx_accounts_contacted_monthly(_s(spark, root).activities)


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate current-balance quantiles per debt age bucket."""
    return approx.approx_balance_quantiles(_s(spark, root).accounts)


def approx_heavy_contact_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding at least 1% of all raw contact attempts."""
    return approx.heavy_contact_accounts(load_raw(spark, root).plain("collection_activities"))


def ptp_kept_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Kept probability for every distinct clean promise."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return models.ptp_kept_propensity(s.ptps, s.accounts, raw.plain("debtors"))


def debtor_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segments of debtors."""
    raw = load_raw(spark, root)
    s = cleanse.SilverTables.cleanse(raw)
    return models.debtor_segmentation(raw.plain("debtors"), s.accounts, s.activities, s.payments)


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cash forecast for the next three months."""
    s = _s(spark, root)
    return models.cash_forecast(s.payments, s.settlements, horizon=3)


def recoverable_book_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Payments expected on each account over the next three months, with a back-test."""
    s = _s(spark, root)
    return models.recoverable_book_estimate(stored(s.accounts, "accounts"), stored(s.payments, "payments"))
