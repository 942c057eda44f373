"""Reading extract tables and CSV files, and writing yearly tables."""

from classlens.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
