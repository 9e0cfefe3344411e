"""Layered refresh: raw -> bronze -> silver -> gold, written as Parquet.

Layout under an output root::

    <version>/bronze/<table>            raw rows + _ingested_ts + input-order columns
    <version>/silver/<table>_clean      cleansed tables (accounts_clean, ...)
    <version>/silver/<table>_rejected   every rejected row with its reason
    <version>/silver/unknown_accounts   account ids that rows refer to and no clean account has
    <version>/silver/repeated_accounts  account ids with more than one valid row
    <version>/gold/<kpi>                the five KPI tables
    <version>/gold_csv/<kpi>            the same as headed CSV, if asked for
    _runlog                             one row per completed write and per finished run

Each run writes a version of its own, and :func:`current_root` names the newest
finished one. Readers that go through it see whole layers only, also while a
refresh is running, and a rerun replaces every layer at once. Older versions stay
until whoever owns the output folder removes them. Row counts are taken
from the written Parquet files, whose footers carry them, so counting reads
metadata rather than data.
A write is recorded in the run log only after it has committed. Running again
with the ``run_ts`` of a stopped run resumes it: logged writes are skipped, and
anything left half-written is written again from scratch, so the layers end
identical to an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.functions.rules import DEFAULT_AS_OF
from recoverlake.operators import cleanse, kpis
from recoverlake.sources.raw import RawTables, with_declared_types
from recoverlake.sources.schemas import CLEANSED_TABLES, TABLES
from recoverlake.sources.sinks import read_csv_report, write_csv_report

SILVER_NAMES = {
    "accounts": "accounts_clean",
    "collection_activities": "activities_clean",
    "ptps": "ptps_clean",
    "payments": "payments_clean",
    "settlements": "settlements_clean",
}

GOLD_TABLES = ["recovery_by_debt_age_bucket", "ptp_status_summary",
               "agent_performance_leaderboard", "settlement_discount_analysis",
               "monthly_cash_collected"]


class StopRequested(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate a crash mid-refresh."""


def _run_log(spark: SparkSession, out_root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_root}/_runlog")
    except AnalysisException:
        return None


def current_root(spark: SparkSession, out_root: str) -> str:
    """Folder of the newest finished version: ``<it>/gold/<table>`` and so on."""
    log = _run_log(spark, out_root)
    newest = log and log.where("layer = 'run'").agg(F.max_by("table_name", "logged_at")).first()[0]
    if not newest:
        raise FileNotFoundError(f"no finished refresh under {out_root}")
    return f"{out_root}/{newest}"


@dataclass
class RefreshRun:
    """State of one refresh run: where it writes and what it has written."""

    spark: SparkSession
    out_root: str
    run_ts: dt.datetime
    stop_after: int | None = None
    writes: int = 0
    done: dict = field(default_factory=dict)

    @property
    def run_id(self) -> str:
        return f"{self.run_ts:%Y%m%dT%H%M%S%f}"

    def __post_init__(self):
        self.done = self._logged_writes()

    def path(self, layer: str, table: str) -> str:
        return f"{self.out_root}/{self.version}/{layer}/{table}"

    def _logged_writes(self) -> dict:
        """Tables written by an unfinished run of this time; a finished one starts anew."""
        self.version = f"{self.run_id}-0"
        log = _run_log(self.spark, self.out_root)
        if log is None:
            return {}
        finished = log.where((F.col("run_id") == self.run_id) & (F.col("layer") == "run")).count()
        self.version = f"{self.run_id}-{finished}"
        rows = log.where(F.col("run_id") == self.version).select("layer", "table_name", "rows").collect()
        return {(r["layer"], r["table_name"]): r["rows"] for r in rows}

    def _log(self, entries: list[tuple[str, str, str, int]]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame(
            [(*entry, now) for entry in entries],
            "run_id string, layer string, table_name string, rows bigint, logged_at timestamp"
        ).coalesce(1).write.mode("append").parquet(f"{self.out_root}/_runlog")

    def finish(self) -> None:
        """Publish this version: readers see it, and a rerun writes another one."""
        self._log([(self.run_id, "run", self.version, len(self.done))])

    def _write_one(self, df: DataFrame, layer: str, table: str) -> int:
        if layer == "gold_csv":
            write_csv_report(df, self.path(layer, table))
            return self.done[("gold", table)]
        df.write.mode("overwrite").parquet(self.path(layer, table))
        return self.read(layer, table).count()

    def write_many(self, items: list[tuple[DataFrame, str, str]]) -> dict[str, int]:
        """Write several independent tables concurrently, then log them.

        Each table is its own Spark job; submitting them from parallel
        threads lets small tables share the cluster instead of queueing.
        Tables this run already wrote are skipped. The run log gets one
        append per group, after every write in it has committed.
        """
        todo = [(df, layer, table) for df, layer, table in items if (layer, table) not in self.done]
        if self.stop_after is not None and todo:
            room = self.stop_after - self.writes
            if room <= 0:
                raise StopRequested(f"stopped before writing {todo[0][1]}/{todo[0][2]}")
            todo = todo[:room]
        if todo:
            with ThreadPoolExecutor(max_workers=min(len(todo), 8)) as pool:
                counts = list(pool.map(lambda it: self._write_one(*it), todo))
            self._log([(self.version, layer, table, n) for (_, layer, table), n in zip(todo, counts)])
            for (_, layer, table), n in zip(todo, counts):
                self.done[(layer, table)] = n
            self.writes += len(todo)
        missing = [(layer, table) for _, layer, table in items if (layer, table) not in self.done]
        if missing:
            raise StopRequested(f"stopped before writing {missing[0][0]}/{missing[0][1]}")
        return {table: self.done[(layer, table)] for _, layer, table in items}

    def write(self, df: DataFrame, layer: str, table: str) -> int:
        """Write one table and log it; skipped if this run already did."""
        return self.write_many([(df, layer, table)])[table]

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))


def bronze_ingest(run: RefreshRun, raw: RawTables) -> dict[str, int]:
    """Land each raw table unchanged plus ``_ingested_ts`` and its input
    order columns; returns rows ingested per table."""
    ts = cleanse.run_timestamp(run.run_ts)
    return run.write_many([(raw.get(t).withColumn("_ingested_ts", ts), "bronze", t) for t in TABLES])


def read_bronze(run: RefreshRun, fmt: str = "parquet") -> RawTables:
    """Bronze tables as raw input for silver (order columns included). Bronze keeps
    the text of CSV feeds as sent; it gets its declared types here."""
    tables = {t: run.read("bronze", t).drop("_ingested_ts") for t in TABLES}
    return RawTables(**{t: with_declared_types(df, t) if fmt == "csv" else df for t, df in tables.items()})


def write_silver(run: RefreshRun, raw: RawTables, children: list[str]) -> dict[str, int]:
    """Cleanse the accounts, then each of ``children`` against the stored list of
    ids without a clean account; returns the clean rows per table."""
    ts = cleanse.run_timestamp(run.run_ts)
    counts = {"accounts": run.write(cleanse.silver_accounts(raw.accounts, ts), "silver",
                                    SILVER_NAMES["accounts"])}
    keys = cleanse.account_keys(run.read("silver", SILVER_NAMES["accounts"]))
    run.write(cleanse.unknown_keys([raw.get(t) for t in children], keys), "silver", "unknown_accounts")
    unknown = cleanse.id_list(run.read("silver", "unknown_accounts"))
    written = run.write_many(
        [(cleanse.silver_child(raw.get(t), t, None, ts, unknown), "silver", SILVER_NAMES[t]) for t in children])
    return counts | {t: written[SILVER_NAMES[t]] for t in children}


def silver_refresh(run: RefreshRun, bronze: RawTables) -> dict[str, tuple[int, int]]:
    """Cleanse bronze into silver; returns (clean, rejected) per table. The rejected
    rows (:func:`rejected_items`) depend only on bronze and the stored ids, so
    they are written alongside the gold tables."""
    counts = write_silver(run, bronze, CLEANSED_TABLES[1:])
    out = {}
    for t in CLEANSED_TABLES:
        n_in = run.done.get(("bronze", t))
        if n_in is None:
            n_in = run.read("bronze", t).count()
        out[t] = (counts[t], n_in - counts[t])
    return out


def silver_tables(run: RefreshRun) -> cleanse.SilverTables:
    """The stored silver tables of a run; None for those it has not written."""
    return cleanse.SilverTables.from_frames(
        **{t: run.read("silver", SILVER_NAMES[t]) if ("silver", SILVER_NAMES[t]) in run.done else None
           for t in CLEANSED_TABLES})


def gold_frames(silver: cleanse.SilverTables) -> dict[str, DataFrame]:
    """The five gold KPI tables as lazy DataFrames."""
    return {
        "recovery_by_debt_age_bucket": kpis.recovery_by_debt_age_bucket(silver.accounts),
        "ptp_status_summary": kpis.ptp_status_summary(silver.ptps),
        "agent_performance_leaderboard": kpis.agent_performance_leaderboard(silver.accounts),
        "settlement_discount_analysis": kpis.settlement_discount_analysis(silver.settlements),
        "monthly_cash_collected": kpis.monthly_cash_collected(silver.payments, silver.settlements),
    }


def rejected_items(run: RefreshRun, bronze: RawTables) -> list[tuple[DataFrame, str, str]]:
    """A table to write for each cleansed table's rejected rows, found by the stored unknown and repeated ids."""
    run.write(cleanse.repeated_keys(bronze.accounts), "silver", "repeated_accounts")
    listed = [cleanse.id_list(run.read("silver", name)) for name in ("unknown_accounts", "repeated_accounts")]
    return [(df, "silver", f"{t}_rejected") for t, df in cleanse.rejected_rows(bronze, None, *listed).items()]


def gold_refresh(run: RefreshRun, silver: cleanse.SilverTables,
                 also: list[tuple[DataFrame, str, str]] | None = None) -> tuple[dict[str, int], float]:
    """Write the five gold tables (plus any independent ``also`` tables in
    the same concurrent group); returns the gold row counts and kept rate."""
    written = run.write_many(list(also or []) + [(df, "gold", name) for name, df in gold_frames(silver).items()])
    counts = {name: written[name] for name in GOLD_TABLES}
    return counts, kept_rate_of(run.read("gold", "ptp_status_summary"))


def kept_rate_of(statuses: DataFrame) -> float:
    """Kept rate of resolved promises from the gold table of promises per status."""
    kept = statuses.agg(F.coalesce(F.sum(F.when(F.col("status") == "kept", F.col("count"))), F.lit(0)).alias("k"),
                        F.coalesce(F.sum(F.when(F.col("status") == "broken", F.col("count"))), F.lit(0)).alias("b"))
    return float(kept.select(kpis.kept_rate(F.col("k"), F.col("b"))).first()[0])


def gold_report(spark: SparkSession, counts: dict[str, int], kept_rate: float) -> DataFrame:
    """Gold write summary: (table_name, rows, kept_rate)."""
    rows = [(name, n, None) for name, n in counts.items()] + [("ptp_kept_rate", None, kept_rate)]
    return spark.createDataFrame(rows, "table_name string, rows bigint, kept_rate double")


def full_refresh(spark: SparkSession, in_root: str, out_root: str,
                 as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime | None = None,
                 stop_after: int | None = None, fmt: str = "parquet",
                 gold_format: str = "parquet") -> DataFrame:
    """Raw to bronze to silver to gold in one run; returns the run report in
    long form (metric, item, value): rows ingested, clean and rejected rows,
    kept rate, the five top agents' recovered totals and total cash.

    ``as_of`` is the reporting date; the stored buckets and statuses are
    trusted, so none of the written tables depends on it. ``fmt`` is the
    feed format under ``in_root``: ``parquet`` (``<table>.parquet``) or
    ``csv`` (headed ``<table>.csv`` files or folders). With ``gold_format``
    ``csv`` the five gold tables are delivered as headed CSV too.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    run = RefreshRun(spark, out_root.rstrip("/"), run_ts, stop_after)
    ingested = bronze_ingest(run, RawTables.load(
        spark, in_root, fmt="csv_text" if fmt == "csv" else fmt, ordered=tuple(TABLES)))
    bronze = read_bronze(run, fmt)
    cleaned = silver_refresh(run, bronze)
    silver = silver_tables(run)
    _, rate = gold_refresh(run, silver, also=rejected_items(run, bronze))
    if gold_format == "csv":
        run.write_many([(run.read("gold", name), "gold_csv", name) for name in GOLD_TABLES])
    report = refresh_report(ingested, cleaned, rate, run.read("gold", "agent_performance_leaderboard"),
                            run.read("gold", "monthly_cash_collected"))
    run.finish()
    return report


def refresh_report(ingested: dict[str, int], cleaned: dict[str, tuple[int, int]], rate: float,
                   board: DataFrame, monthly: DataFrame) -> DataFrame:
    """What a refresh did, as (metric, item, value): rows received per table, clean and rejected
    rows, kept rate, the five agents that recovered most and total cash."""
    report = [("rows_ingested", t, float(n)) for t, n in ingested.items()]
    for t, (clean, rejected) in cleaned.items():
        report += [("clean_rows", t, float(clean)), ("rejected_rows", t, float(rejected))]
    report.append(("ptp_kept_rate", None, rate))
    for r in board.orderBy(F.desc("total_recovered"), F.asc("assigned_agent")).limit(5).collect():
        report.append(("top_agent_recovered", r["assigned_agent"], float(r["total_recovered"])))
    total = monthly.agg(F.coalesce(F.sum("total_cash_collected"), F.lit(0))).first()[0]
    report.append(("total_cash_collected", None, float(total)))
    return board.sparkSession.createDataFrame(report, "metric string, item string, value double")


def read_gold_csv(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The five gold tables of the newest finished version, read from their CSV files."""
    root = current_root(spark, out_root)
    return {name: read_csv_report(spark, f"{root}/gold_csv/{name}", spark.read.parquet(f"{root}/gold/{name}").schema)
            for name in GOLD_TABLES}


def layer_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows in every table of the newest finished version, counted from the stored data."""
    root = current_root(spark, out_root)
    parts = []
    for layer, names in [("bronze", TABLES),
                         ("silver", [*SILVER_NAMES.values(), *(f"{t}_rejected" for t in CLEANSED_TABLES)]),
                         ("gold", GOLD_TABLES)]:
        for name in names:
            df = spark.read.parquet(f"{root}/{layer}/{name}")
            parts.append(df.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("layer", "table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def restart_drill(spark: SparkSession, in_root: str, out_root: str, stop_after: int,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Stop a full refresh after ``stop_after`` writes, run it again with the
    same run time, and report the rows of every layer table afterwards."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    try:
        full_refresh(spark, in_root, out_root, run_ts=run_ts, stop_after=stop_after)
    except StopRequested:
        pass
    full_refresh(spark, in_root, out_root, run_ts=run_ts)
    return layer_counts(spark, out_root)

