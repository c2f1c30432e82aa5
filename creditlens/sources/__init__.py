"""Sources and sinks: Parquet tables, delivered CSV lines, snapshot tables."""

from creditlens.sources.tables import (
    APPLICATION_SCHEMA,
    BUREAU_SCHEMA,
    load_table,
)

__all__ = ["APPLICATION_SCHEMA", "BUREAU_SCHEMA", "load_table"]
