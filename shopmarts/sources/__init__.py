"""Sources (raw extracts, lookups) and sinks (tables, published warehouses)."""

from shopmarts.sources.published import Build, PublishedTables, publish_tables, warehouse_root
from shopmarts.sources.raw import RawTables, seed_load, source_scan
from shopmarts.sources.sinks import run_folder, storage_root, stored_step, table_sink

__all__ = [
    "Build",
    "PublishedTables",
    "RawTables",
    "publish_tables",
    "run_folder",
    "seed_load",
    "source_scan",
    "storage_root",
    "stored_step",
    "table_sink",
    "warehouse_root",
]
