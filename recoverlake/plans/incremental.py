"""Incremental loads into silver tables that already exist.

* :func:`insert_new_accounts` merges a batch of raw accounts into stored
  clean accounts, inserting only account ids not yet present (existing rows
  always win). The batch is cleansed exactly like a full load; surviving rows
  are appended, so a repeated batch inserts nothing.
* :func:`append_payment_batch` cleanses one arrival batch of payments against
  fixed clean accounts and adds it as its own ``batch_id=`` folder of the
  silver table, recording the batch id in a small log table; re-applying a
  recorded batch adds nothing, and a batch interrupted before its log entry
  is rewritten, not duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.operators import cleanse


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def insert_new_accounts(spark: SparkSession, table_path: str, batch: DataFrame,
                        run_ts: dt.datetime | None = None) -> int:
    """Append the batch's clean accounts whose id is not yet in the stored
    table at ``table_path`` (a missing id equals a missing id).

    ``batch`` carries the raw account columns plus the input-order columns.
    Returns the number of rows inserted.
    """
    existing = spark.read.parquet(table_path)
    fresh = cleanse.silver_accounts(batch, cleanse.run_timestamp(run_ts))
    keys = existing.select(F.col("account_id").alias("_key"))
    new_rows = cleanse.matches_key(fresh, keys, "left_anti").select(*existing.columns)
    before = existing.count()
    new_rows.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).count() - before


def applied_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Ids of the batches already recorded in the log at ``log_path``."""
    log = _read_or_none(spark, log_path)
    return set() if log is None else {r[0] for r in log.select("batch_id").distinct().collect()}


def append_payment_batch(spark: SparkSession, silver_path: str, log_path: str, batch_id: str,
                         batch: DataFrame, keys: DataFrame,
                         run_ts: dt.datetime | None = None,
                         applied: set[str] | None = None) -> bool:
    """Cleanse one payments batch and append it to ``silver_path`` unless
    ``batch_id`` is already in the log at ``log_path``. Returns whether the
    batch was applied now.

    ``applied`` may carry the ids read once with :func:`applied_batches`
    when many batches are applied in a row; it is updated in place. The log
    entry is written only after the batch's rows have committed, so a stop
    between the two re-applies the batch: the append then repeats, which is
    why a batch is written under its own ``batch_id=`` folder with
    ``overwrite`` rather than appended blindly.
    """
    if applied is None:
        applied = applied_batches(spark, log_path)
    if batch_id in applied:
        return False
    clean = cleanse.silver_child(batch, "payments", keys, cleanse.run_timestamp(run_ts))
    clean.write.mode("overwrite").parquet(f"{silver_path}/batch_id={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(log_path)
    applied.add(batch_id)
    return True
