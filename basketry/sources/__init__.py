"""Table readers and writers with declared schemas."""

from basketry.sources.tables import (SchemaMismatch, conform, read_jdbc, read_table,
                                     scan_products, table_path, write_jdbc, write_table,
                                     write_tables)

__all__ = ["SchemaMismatch", "conform", "read_jdbc", "read_table",
           "table_path", "write_jdbc", "write_table", "write_tables"]
