"""The rows that a stream has taken in, kept in order of a column by which later batches find theirs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_arrivals(rows: DataFrame, root: str, batch_id: int, order: str) -> DataFrame:
    """Adds a batch's rows to those below ``root`` and gives them as written, so that the batch
    is computed once. A batch that runs again adds a second copy of its rows."""
    written = f"{root}/batch_id={batch_id}/{uuid.uuid4().hex[:8]}"
    rows.sortWithinPartitions(order).write.parquet(written)
    return rows.sparkSession.read.schema(rows.schema).parquet(written)


def arrivals_like(rows: DataFrame, root: str, order: str, *same: str) -> DataFrame:
    """All rows kept below ``root`` that equal one of ``rows`` in the columns ``same``.

    Files are sorted by ``order``, so its span in ``rows`` reaches the scan and skips the rest.
    """
    lo, hi = rows.agg(F.min(order), F.max(order)).first()
    kept = rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/*/*")
    return kept.where(F.col(order).between(lo, hi)).join(rows.select(*same).distinct(), list(same), "left_semi")
