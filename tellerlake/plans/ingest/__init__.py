"""Bronze ingestion from the source database and landing zone, and bronze table maintenance."""
