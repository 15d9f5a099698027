"""Table schemas, scans, ingest jobs and exports."""
