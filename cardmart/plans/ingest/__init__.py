"""Export file ingestion, raw layer staging and CSV exports."""
