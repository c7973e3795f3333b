"""Reading inputs, validating them, and writing results."""

from staytrace.sources.sinks import materialize, read_csv, read_table, replace_table, write_csv_report, write_csv_table
from staytrace.sources.tables import SCHEMAS, TIMELINE_SCHEMA, Tables, scan_table, table_path
from staytrace.sources.workspace import checkpoint_root, output_path, output_root, stream_checkpoint

__all__ = [
    "SCHEMAS",
    "TIMELINE_SCHEMA",
    "Tables",
    "checkpoint_root",
    "materialize",
    "output_path",
    "output_root",
    "read_csv",
    "read_table",
    "replace_table",
    "scan_table",
    "stream_checkpoint",
    "table_path",
    "write_csv_report",
    "write_csv_table",
]
