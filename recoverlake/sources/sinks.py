"""Report tables as headed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace a headed CSV report at ``path``.

    Quotes are escaped by doubling and white space is kept; an empty text is
    written as ``""``, a missing value as nothing.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report of :func:`write_csv_report` back, texts exactly as they were.

    The null token is one that no report holds, which keeps ``""`` apart from nothing."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("nullValue", "\0").option("multiLine", True).csv(path))
