"""Storage layer: crash-safe Parquet tables, CSV exports and the shared checkpoint directory."""
