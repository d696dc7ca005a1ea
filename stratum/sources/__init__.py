"""Sources and sinks: HTTP pages, JSON snapshots, Parquet layers, tables."""
