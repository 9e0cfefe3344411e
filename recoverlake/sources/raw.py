"""Reading raw feeds with their input order preserved.

Keep-first deduplication needs the order rows arrived in, which a
distributed scan does not keep. Each reader therefore records where a row
came from: ``_src_file`` (file path), ``_src_block`` (split start, for text
formats) and ``_src_row`` (row position). Sorting by those three restores
file-path-then-row order across any number of files and splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.sources.schemas import RAW_SCHEMAS, TABLES

ORDER_COLS = ["_src_file", "_src_block", "_src_row"]

#: Tokens a CSV feed uses for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"]


def _with_parquet_order(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.lit(0).cast("long").alias("_src_block"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (file or folder) with its input order attached."""
    return _with_parquet_order(spark.read.parquet(path))


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV feed as text, with its input order attached.

    Columns bind by header name; files of one feed must have the same header, and
    one that differs is an error.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("multiLine", multiline).option("inferSchema", False)
           .option("enforceSchema", False).csv(path))
    return raw.select(
        "*",
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.file_block_start").alias("_src_block"),
        F.monotonically_increasing_id().alias("_src_row"),
    )


def with_declared_types(text: DataFrame, table: str) -> DataFrame:
    """Cast the declared columns of a text feed; undeclared ones stay text.

    Missing-value tokens become null before casting, so a NaN amount never passes
    a ``> 0`` check. Text that is no value of its column's type becomes null too.
    """
    declared = dict(RAW_SCHEMAS[table])
    found = {c: F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).try_cast(declared[c])
             for c in text.columns if c in declared}
    return text.withColumns(found)


def read_csv_table(spark: SparkSession, path: str, table: str,
                   multiline: bool = False) -> DataFrame:
    """Read a headed CSV feed with the declared types of ``table``."""
    return with_declared_types(read_csv_text(spark, path, multiline), table)


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``table`` under ``root`` with order columns attached.

    ``fmt`` is ``parquet``, ``csv`` (declared types) or ``csv_text`` (as sent)."""
    if fmt == "parquet":
        return read_parquet_table(spark, f"{root}/{table}.parquet")
    if fmt == "csv":
        return read_csv_table(spark, f"{root}/{table}.csv", table)
    if fmt == "csv_text":
        return read_csv_text(spark, f"{root}/{table}.csv")
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class RawTables:
    """The six raw feeds of one load, each with order columns attached."""

    debtors: DataFrame
    accounts: DataFrame
    collection_activities: DataFrame
    ptps: DataFrame
    payments: DataFrame
    settlements: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet",
             ordered: tuple[str, ...] = ("accounts",)) -> "RawTables":
        """Load the six feeds; tables in ``ordered`` (by default only the
        accounts, the one table deduplicated keep-first) carry the order
        columns, the others are read plainly so their scans skip file
        metadata. Pass ``ordered=TABLES`` to record order everywhere."""
        return cls(**{t: read_table(spark, root, t, fmt) if t in ordered or fmt != "parquet"
                      else spark.read.parquet(f"{root}/{t}.parquet") for t in TABLES})

    def get(self, table: str) -> DataFrame:
        return getattr(self, table)

    def plain(self, table: str) -> DataFrame:
        """The table without order columns, exactly as it was sent."""
        return self.get(table).drop(*[c for c in ORDER_COLS if c in self.get(table).columns])
