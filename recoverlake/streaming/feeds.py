"""Structured Streaming jobs over arriving feed files.

Every job reads a landing folder with the file source (new files are picked
up as they arrive), keeps its progress in a checkpoint folder, and runs with
``availableNow`` so a scheduled run drains everything that has landed and
stops; running it again later (or after a crash) continues from the
checkpoint. Sinks are exactly-once:

* append-only outputs use the Parquet file sink, whose commit log ignores a
  replayed micro-batch;
* result tables (aggregates, alert sets) are written by ``foreachBatch`` into
  a folder named after the batch id with ``overwrite``, so a replayed batch
  rewrites the same folder instead of adding rows.

Stateful operators (deduplication, aggregation) keep their state in the
checkpoint. No watermark drops late rows: a record logged weeks late still
updates its month or hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.functions.rules import DEFAULT_AS_OF
from recoverlake.operators import cleanse, kpis, timeline
from recoverlake.sources.schemas import ddl

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen ids, aggregates) in RocksDB, off heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_feed(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
              files_per_batch: int | None = None) -> DataFrame:
    """A stream of a raw feed's files under ``folder``.

    ``file_glob`` selects the feed when several share a folder (for instance
    ``payments.parquet``); what it names may be a file or a folder of part files,
    and must exist. ``files_per_batch`` limits how many new files one micro-batch
    takes; without it a batch takes all that have arrived.
    """
    reader = spark.readStream.schema(ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not file_glob:
        return reader.parquet(folder)
    path = f"{folder}/{{{file_glob}}}"
    spark.read.schema(ddl(table)).parquet(path)  # fails if there is no such feed
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The highest ``v=<batch>`` version written under ``folder``."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException:
        return None
    top = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == top).drop("v")


def bronze_payments_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                           file_glob: str | None = None) -> None:
    """Land arriving payment files in bronze, exactly once, each row stamped
    with the time its micro-batch was written."""
    stream = read_feed(spark, folder, "payments", file_glob)
    stamped = stream.withColumn("_ingested_ts", F.current_timestamp())
    _run(stamped.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


def monthly_cash_stream(spark: SparkSession, folder: str, keys: DataFrame, out: str,
                        checkpoint: str, file_glob: str | None = None) -> None:
    """Keep monthly payment totals current as payment files arrive.

    Rows are cleansed against fixed clean account keys (a stream-static
    semi join), then summed per month in checkpointed state. Each micro-batch
    writes the full, small result table as version ``v=<batch id>``.
    """
    use_rocksdb_state(spark)
    stream = read_feed(spark, folder, "payments", file_glob)
    clean = cleanse.silver_child(stream, "payments", keys, F.current_timestamp())
    monthly = kpis.monthly_payments(clean)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_monthly_cash(spark: SparkSession, out: str) -> DataFrame:
    """The current monthly cash table written by :func:`monthly_cash_stream`."""
    latest = _latest_version(spark, out)
    if latest is None:
        return spark.createDataFrame([], "month string, payments_collected decimal(28,2)")
    return latest


def agent_hourly_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        file_glob: str | None = None) -> None:
    """Attempts and promises per agent per logged hour (UTC), counting each
    activity id once across all micro-batches.

    The stream runs in update mode: a micro-batch writes only the (agent,
    hour) rows it changed, under ``updates/batch=<id>`` (overwrite, so a
    replay is harmless). The result grows with the hours of history, so
    rewriting all of it every batch would not scale; the current table is
    the newest row per key (:func:`read_agent_hourly`).
    """
    use_rocksdb_state(spark)
    stream = read_feed(spark, folder, "collection_activities", file_glob)
    once = stream.where(F.col("agent_id").isNotNull()).dropDuplicates(["activity_id"])
    hourly = once.groupBy("agent_id", F.date_trunc("hour", "logged_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("outcome") == "promise_to_pay").cast("bigint").alias("promises"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    _run(hourly.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def read_agent_hourly(spark: SparkSession, out: str) -> DataFrame:
    """Current attempts and promises per (agent, hour): the newest update of
    each key across all micro-batches."""
    try:
        updates = spark.read.parquet(f"{out}/updates")
    except AnalysisException:
        return spark.createDataFrame([], "agent_id string, hour_start timestamp, attempts bigint, promises bigint")
    newest = updates.groupBy("agent_id", "hour_start").agg(
        F.max_by(F.struct("attempts", "promises"), "batch").alias("_v"))
    return newest.select("agent_id", "hour_start", "_v.attempts", "_v.promises")


def activity_dedup_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                          file_glob: str | None = None) -> None:
    """Pass each activity id through once, however often the feed re-sends
    it; the set of seen ids lives in checkpointed state."""
    use_rocksdb_state(spark)
    stream = read_feed(spark, folder, "collection_activities", file_glob)
    once = stream.dropDuplicates(["activity_id"])
    _run(once.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)


_PROMISE_COLS = ["ptp_id", "created_date", "promised_date", "promised_amount", "status"]
_PAYMENT_COLS = ["payment_date", "amount"]


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    types = {"ptp_id": "string", "created_date": "date", "promised_date": "date",
             "promised_amount": "decimal(18,2)", "status": "string",
             "payment_date": "date", "amount": "decimal(28,2)"}
    present = set(df.columns)
    return df.select(F.lit(kind).alias("kind"), "account_id",
                     *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
                       for c, t in types.items()])


def account_bucket(c: str, buckets: int):
    """A stable bucket number for an account id (missing ids share one)."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(buckets)).cast("int")


def broken_promise_alert_stream(spark: SparkSession, folder: str, keys: DataFrame, out: str,
                                checkpoint: str, ptp_glob: str | None = None,
                                payment_glob: str | None = None,
                                as_of: dt.date = DEFAULT_AS_OF, buckets: int = 64) -> None:
    """Alerts for due promises not covered by payments, as promise and
    payment files arrive in any order.

    Each micro-batch (1) stores its distinct promises and its payment totals per
    account and day under ``seen/batch=<id>``, partitioned by an account-hash ``bucket`` (overwrite, so a replay is
    harmless), (2) re-reconciles only the accounts it touched, reading only
    the buckets those accounts fall in (partition pruning, at most
    ``buckets`` values), and (3) writes their promises' current alert state
    under ``state/batch=<id>``. Once all that has arrived is processed, the
    promises left uncovered and not alerted before are added to the alert sink
    (:func:`emit_alerts`), so a payment in a later file of the same drain prevents
    an alert, and no promise is alerted twice.
    """
    ptps = cleanse.silver_child(read_feed(spark, folder, "ptps", ptp_glob), "ptps", keys,
                                F.current_timestamp())
    pays = cleanse.silver_child(read_feed(spark, folder, "payments", payment_glob), "payments", keys,
                                F.current_timestamp())
    both = _tagged(ptps, "ptp").unionByName(_tagged(pays, "payment"))

    def process(batch: DataFrame, batch_id: int) -> None:
        daily = (batch.where("kind = 'payment'").groupBy("account_id", "payment_date")
                 .agg(F.sum("amount").alias("amount")))
        batch = batch.where("kind = 'ptp'").distinct().unionByName(_tagged(daily, "payment"))
        batch = batch.withColumn("bucket", account_bucket("account_id", buckets))
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/seen/batch={batch_id}")
        stored = spark.read.parquet(f"{out}/seen/batch={batch_id}")
        hit = [r[0] for r in stored.select("bucket").distinct().collect()]
        seen = (spark.read.parquet(f"{out}/seen")
                .where((F.col("batch") <= batch_id) & F.col("bucket").isin(hit)))
        touched = stored.select(F.col("account_id").alias("_key")).distinct()
        mine = cleanse.matches_key(seen, touched)
        promises = mine.where(F.col("kind") == "ptp").select("account_id", *_PROMISE_COLS)
        payments = mine.where(F.col("kind") == "payment").select("account_id", *_PAYMENT_COLS)
        rec = timeline.ptp_payment_reconciliation(promises, payments, as_of)
        detail = promises.select("ptp_id", F.col("promised_date").alias("_pd"),
                                 F.col("promised_amount").alias("_pa"))
        state = (rec.join(detail, "ptp_id").select(
            "ptp_id", "account_id", F.col("_pd").alias("promised_date"),
            F.col("_pa").alias("promised_amount"), "paid_in_window",
            (F.col("due") & ~F.col("honoured")).alias("raised"))
            .dropDuplicates(["ptp_id"]))
        state.write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}")

    _run(both.writeStream.foreachBatch(process), checkpoint)
    emit_alerts(both.sparkSession, out)


ALERT = ("ptp_id string, account_id string, promised_date date, promised_amount decimal(18,2), "
         "paid_in_window decimal(28,2)")


def _raised(state: DataFrame) -> DataFrame:
    """Promises whose newest row in ``state`` is raised."""
    w = Window.partitionBy("ptp_id").orderBy(F.desc("batch"))
    latest = state.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return latest.where("raised").select("ptp_id", "account_id", "promised_date", "promised_amount",
                                         "paid_in_window")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def emit_alerts(spark: SparkSession, out: str) -> None:
    """Add an alert for each newly uncovered promise to the sink.

    Only state written since the last emission is read. The alerts go to the
    numbered folder ``alerts/part=<n>`` and count as sent once ``sent`` lists it; an
    emission that stopped before that is written again in the same place.
    """
    sent = _read_or_empty(spark, f"{out}/sent", "part int, upto long")
    part, upto = sent.agg(F.count("*"), F.coalesce(F.max("upto"), F.lit(-1))).first()
    fresh = _read_or_empty(spark, f"{out}/state", f"{ALERT}, raised boolean, batch int").where(F.col("batch") > upto)
    newest = fresh.agg(F.max("batch")).first()[0]
    if newest is None:
        return
    alerts = _raised(fresh).join(sent_alerts(spark, out).select("ptp_id"), "ptp_id", "left_anti")
    alerts.write.mode("overwrite").parquet(f"{out}/alerts/part={part}")
    spark.createDataFrame([(part, newest)], "part int, upto long").write.mode("append").parquet(f"{out}/sent")


def sent_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert sent so far, one per promise, with the figures of that time."""
    sent = _read_or_empty(spark, f"{out}/sent", "part int, upto long")
    alerts = _read_or_empty(spark, f"{out}/alerts", f"{ALERT}, part int")
    return alerts.where(F.col("part") < sent.count()).drop("part")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The sent alerts that still stand, with today's figures: promises that later
    payments have covered are left out."""
    return _raised(_read_or_empty(spark, f"{out}/state", f"{ALERT}, raised boolean, batch int"))
