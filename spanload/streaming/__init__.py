"""Structured Streaming jobs: continuous copy into a list-partitioned target,
live load progress, and the keyed state table maintained from its events.

Every stream keeps its offsets and state under a checkpoint folder, and every
output is written so that replaying a micro-batch after a restart gives the
same result: a file sink with its commit log, or a new table version per batch
id published by repointing a catalog table.
"""
