"""Sources and sinks: typed table loading and file exports."""

from forecourt.sources.tables import (
    SchemaMismatch,
    StationTables,
    load_station_tables,
    read_table,
)

__all__ = ["SchemaMismatch", "StationTables", "load_station_tables", "read_table"]
