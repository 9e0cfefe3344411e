"""Data checks: recomputed business rules and raw-table profiles.

The schema check scans each raw table once: every per-column measure is one
aggregate expression of a single wide aggregation, and the one-row result is
unpivoted into (column, measure) rows with ``stack``. The profile adds exact
distinct counts from a single unpivot of (column, value) pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoverlake.functions.rules import DEFAULT_AS_OF, debt_age_bucket
from recoverlake.sources.schemas import POSITIVE_COLUMNS, DOMAINS, RAW_SCHEMAS

KEY = "account_id"


def recompute_debt_age(accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days overdue and bucket recomputed from the placement date, and
    whether the stored values agree exactly."""
    days = F.datediff(F.lit(as_of), F.col("placement_date")).cast("int")
    out = accounts.select(KEY, "days_overdue", "debt_age_bucket", days.alias("days"))
    out = out.withColumn("bucket", debt_age_bucket("days"))
    matches = F.coalesce((F.col("days_overdue") == F.col("days"))
                         & (F.col("debt_age_bucket") == F.col("bucket")), F.lit(False))
    return out.select(KEY, "days", "bucket", matches.alias("matches"))


def ptp_due_status(ptps: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """'pending' when the promised date is after ``as_of``, else 'resolved';
    consistent when the stored status fits that state exactly."""
    due = (F.when(F.col("promised_date") > F.lit(as_of), F.lit("pending"))
           .when(F.col("promised_date").isNotNull(), F.lit("resolved")))
    consistent = (((due == "pending") & (F.col("status") == "pending"))
                  | ((due == "resolved") & F.col("status").isin("kept", "broken")))
    return ptps.select("ptp_id", due.alias("due_status"),
                       F.coalesce(consistent, F.lit(False)).alias("consistent"))


def _stack(triples: list[tuple[str, str, Column]], names: tuple[str, str, str]) -> Column:
    """A ``stack`` generator over (label1, label2, value) triples."""
    args = []
    for a, b, v in triples:
        args += [F.lit(a), F.lit(b), v]
    return F.stack(F.lit(len(triples)), *args).alias(*names)


def raw_schema_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: missing and extra columns, then per column the rows
    that are null (or NaN), not positive (amount columns) or outside the
    documented values (enumerated columns, nulls excluded)."""
    results = []
    spark = next(iter(tables.values())).sparkSession
    schema_rows = []
    for table, df in tables.items():
        declared = [n for n, _ in RAW_SCHEMAS[table]]
        present = set(df.columns)
        schema_rows += [(table, c, "missing_column", 0) for c in declared if c not in present]
        schema_rows += [(table, c, "extra_column", 0) for c in df.columns if c not in declared]
        checks = []
        types = dict(df.dtypes)
        for c in declared:
            if c not in present:
                continue
            missing = F.col(c).isNull()
            if types[c] in ("double", "float"):
                missing = missing | F.isnan(c)
            checks.append((c, "null", F.count_if(missing)))
            if c in POSITIVE_COLUMNS.get(table, []):
                checks.append((c, "not_positive", F.count_if(F.col(c) <= 0)))
            domain = DOMAINS.get((table, c))
            if domain:
                checks.append((c, "unknown_value",
                               F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(domain))))
        if not checks:
            continue
        agg = df.agg(*[v.alias(f"_m{i}") for i, (_, _, v) in enumerate(checks)])
        stacked = agg.select(_stack([(c, p, F.col(f"_m{i}").cast("bigint"))
                                     for i, (c, p, _) in enumerate(checks)],
                                    ("column_name", "problem", "rows")))
        results.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "problem", "rows")
                       .where(F.col("rows") > 0))
    out = spark.createDataFrame(schema_rows, "table_name string, column_name string, problem string, rows bigint")
    for r in results:
        out = out.unionByName(r)
    return out


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as report text: plain decimals, ISO dates, UTC timestamps."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        s = c.cast("decimal(38,12)").cast("string")
        s = F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", ".0")
        return s
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _canonical_text(c: Column, dtype: T.DataType) -> Column:
    """A text key that is equal exactly when values are equal as Spark groups
    them (every NaN alike, -0.0 equal to 0.0)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit("NaN")).when(c == 0, F.lit("0")).otherwise(c.cast("string"))
    return c.cast("string")


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, nulls, NaNs, distinct values (NaN as
    one value) and least / greatest value as text (NaN excluded).

    Distinct counts come from one unpivot of (column, value) pairs, reduced
    with a hash ``distinct`` (map-side, so repeated values never cross the
    network twice) and counted per column; the other measures are one wide
    aggregate. Both are joined on the column index, at most one row per
    column.
    """
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
            usable = F.when(~F.isnan(c), c) if is_float else c
            aggs += [
                F.count_if(c.isNull()).alias(f"_n{i}"),
                (F.count_if(F.isnan(c)) if is_float else F.lit(0)).alias(f"_x{i}"),
                F.min(usable).alias(f"_lo{i}"),
                F.max(usable).alias(f"_hi{i}"),
            ]
        agg = df.agg(*aggs)
        rows = []
        for i, f in enumerate(fields):
            rows.append(F.struct(
                F.lit(i).alias("_i"),
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                F.col(f"_x{i}").cast("bigint").alias("nans"),
                _as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                _as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value")))
        measures = agg.select(F.col("_rows").cast("bigint").alias("rows"),
                              F.explode(F.array(*rows)).alias("_c")).select("rows", "_c.*")
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), _canonical_text(F.col(f"`{f.name}`"), f.dataType).alias("_v"))
            for i, f in enumerate(fields)])).alias("_p")).select("_p._i", "_p._v")
        distinct = (pairs.where(F.col("_v").isNotNull()).distinct()
                    .groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values")))
        joined = measures.join(distinct, "_i", "left")
        parts.append(joined.select(
            F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "nans",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "min_value", "max_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
