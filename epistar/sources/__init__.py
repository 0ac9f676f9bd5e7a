"""Readers: raw Parquet tables, delimited folders registered in the catalog, JDBC."""

from epistar.sources.tables import RAW_TABLES, RawTables, read_raw_table

__all__ = ["RAW_TABLES", "RawTables", "read_raw_table"]
