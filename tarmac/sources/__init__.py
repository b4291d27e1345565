"""Reading and writing tables: Parquet inputs, delimited text and the catalog."""

from tarmac.sources.tables import FlightTables, load_tables, read_table

__all__ = ["FlightTables", "load_tables", "read_table"]
