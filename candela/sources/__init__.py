"""Scans: landed tables, JSON array files, raw and compacted zones, message logs."""
