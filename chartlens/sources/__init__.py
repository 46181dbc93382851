"""Readers and writers for landed responses, CSV files, date-partitioned tables and persisted state."""
