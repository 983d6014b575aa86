"""Readers and writers for raw tables, exports, landing zone files and each layer's Parquet tables."""
