"""Writing: list-partitioned targets, full refreshes, appends, staging and partition exchange."""
