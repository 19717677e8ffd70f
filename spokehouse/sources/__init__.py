"""Data sources and sinks: exports, CSV files, catalog tables and scratch space."""
