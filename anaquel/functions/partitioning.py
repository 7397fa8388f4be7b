"""Partition and broadcast sizing based on the number of rows a task holds in memory.

Spark sizes partitions and broadcasts by compressed bytes. This underestimates narrow rows, which
use far more memory in a sort or hash table, and ignores row fan-out within a task.
"""

import math

from pyspark.sql import DataFrame

# Approximate number of rows that one task should sort or keep in a hash table.
TASK_ROWS = 1_000_000


def repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions for a stage holding ``rows`` rows."""
    num_tasks = math.ceil(rows / TASK_ROWS)
    if num_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def prevent_large_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Hint a sort-merge join if ``rows``, the maximum size of ``df``, is too large to broadcast."""
    return df.hint("merge") if rows > TASK_ROWS else df
