"""Reading raw tables with declared schemas, the catalog, and shared storage for outputs."""

from ledgerlens.sources.tables import SCHEMAS, read_stream, read_table, stream_glob, table_path
from ledgerlens.sources.storage import new_run_dir, read_snapshot, shared_root, write_snapshot
from ledgerlens.sources.catalog import (
    create_staging_table,
    create_view,
    drop_table,
    insert_select,
    publish_table,
    scan_namespaced,
    scan_table,
)

__all__ = [
    "SCHEMAS",
    "read_stream",
    "read_table",
    "stream_glob",
    "table_path",
    "new_run_dir",
    "read_snapshot",
    "shared_root",
    "write_snapshot",
    "create_staging_table",
    "create_view",
    "drop_table",
    "insert_select",
    "publish_table",
    "scan_namespaced",
    "scan_table",
]
