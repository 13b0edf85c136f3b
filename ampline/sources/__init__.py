"""Typed readers and writers."""

from ampline.sources.tables import SCHEMAS, read_table, table_path
from ampline.sources.sinks import materialize, export_table, write_run_rows

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "materialize",
    "export_table",
    "write_run_rows",
]
