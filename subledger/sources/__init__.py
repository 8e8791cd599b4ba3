"""Reading tables with their declared schema, and publishing snapshots."""

from subledger.sources.snapshots import Snapshot, add_column, latest_snapshot, publish, rewrite_touched, write_table
from subledger.sources.tables import read_table, scan_table, verify_file_schema

__all__ = ["Snapshot", "add_column", "latest_snapshot", "publish", "read_table", "rewrite_touched", "scan_table",
           "verify_file_schema", "write_table"]
