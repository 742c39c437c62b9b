"""Reading sources: tables by name or path, key ranges, and ranged JDBC extracts."""

from spanload.sources.tables import read_table, scan_range, scan_source

__all__ = ["read_table", "scan_range", "scan_source"]
