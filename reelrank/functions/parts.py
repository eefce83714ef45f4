"""How many parts a table is dealt into."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 500_000
LEAST_ROWS = 50_000  # smaller parts cost more to start than they save


def parts_for(table: DataFrame, rows: int = PART_ROWS) -> int:
    """The number of parts that hold at most about ``rows`` rows of ``table`` each.

    Parts chosen by the session alone grow with the table, and so does the memory of the task that sorts one.
    """
    n, usual = table.count(), int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1 + n // rows, min(usual, 1 + n // LEAST_ROWS))
