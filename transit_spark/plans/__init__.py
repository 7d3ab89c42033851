"""End-to-end jobs that write tables: ingestion, typed snapshots, serving tables, exports."""
