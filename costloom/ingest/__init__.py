"""Jobs that ingest CSV deliveries and nightly loads into tables."""
