"""End-to-end jobs. Each stage reads and writes persisted tables and is idempotent."""
