"""Data I/O for source tables, landing folders, outputs and scratch storage."""
