"""Loading raw and silver tables for one query run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from recoverlake.operators.cleanse import SilverTables
from recoverlake.sources.raw import RawTables


def load_raw(spark: SparkSession, root: str) -> RawTables:
    """The six raw feeds under ``root`` (one Parquet table each).

    Dates, months and hours are defined in UTC, so the session time zone is
    pinned to UTC before any plan is built.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return RawTables.load(spark, root)


def load_silver(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> SilverTables:
    """Silver tables derived lazily from the raw feeds under ``root``."""
    return SilverTables.cleanse(load_raw(spark, root), run_ts)
