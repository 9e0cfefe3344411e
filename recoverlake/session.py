"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC time, ANSI semantics and adaptive
#: execution (runtime broadcast choice, partition coalescing, skew splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "recoverlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach. When it
    is unset, a local session gets a private temporary folder; on a cluster that is
    an error, since executors would not see one another's files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="recoverlake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/recoverlake/{label}-{uuid.uuid4().hex[:12]}"


def dealt(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` dealt by ``cols`` over all shuffle partitions.

    Adaptive execution merges partitions by their compressed size. Narrow rows take
    many times that in sorts and hash tables, so merged ones can fill a task's memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh work folder and read it back."""
    spark = df.sparkSession
    path = f"{fresh_work_dir(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
