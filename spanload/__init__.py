"""spanload: split large tables into balanced key ranges, load them into
list-partitioned targets by append or stage-and-swap, and reconcile and audit
the result, all with the public Spark DataFrame and SQL API."""

__version__ = "0.1.0"
