"""Builders for small hand-made raw tables used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recoverlake.sources.raw import RawTables
from recoverlake.sources.schemas import RAW_SCHEMAS


def _default(typ):
    return None


def table(spark, name, rows, cols):
    """A raw table with the declared schema: listed columns filled from
    ``rows`` (in order), others null; input order kept in the order columns."""
    declared = RAW_SCHEMAS[name]
    full = []
    for r in rows:
        values = dict(zip(cols, r))
        full.append(tuple(values.get(c) for c, _ in declared))
    ddl = ", ".join(f"{c} {t}" for c, t in declared)
    df = spark.createDataFrame(full, ddl) if full else spark.createDataFrame([], ddl)
    w_idx = F.monotonically_increasing_id()
    return df.select("*", F.lit(f"mem://{name}").alias("_src_file"), F.lit(0).cast("long").alias("_src_block"),
                     w_idx.alias("_src_row")).coalesce(1)


def raw_tables(spark, **tables):
    """RawTables with any table not given left empty."""
    out = {}
    for name in RAW_SCHEMAS:
        rows, cols = tables.get(name, ([], [c for c, _ in RAW_SCHEMAS[name]]))
        out[name] = table(spark, name, rows, cols)
    return RawTables(**out)


D = dt.date
