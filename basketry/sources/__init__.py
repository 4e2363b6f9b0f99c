"""Sources and sinks: parquet tables, CSV exports, workbooks, manifests."""
