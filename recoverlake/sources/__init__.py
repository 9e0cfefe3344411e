"""Raw table readers, declared schemas and the bronze layer."""

from recoverlake.sources.raw import ORDER_COLS, RawTables, read_table
from recoverlake.sources.schemas import CLEANSED_TABLES, RAW_SCHEMAS, TABLES

__all__ = ["ORDER_COLS", "RawTables", "read_table", "CLEANSED_TABLES", "RAW_SCHEMAS", "TABLES"]
