"""Data sources and sinks: CSV files, raw drops, tables and topics."""
