"""Size limits that control how work is partitioned. They do not affect results.

Each limit can be set on the session as ``spark.kithlink.<name>``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured, uncompressed size is within this threshold.
BROADCAST_BYTES = Limit("spark.kithlink.broadcastBytes", 32 << 20)
# A key with more rows than this is treated as skewed and split across multiple tasks.
ROWS_PER_TASK = Limit("spark.kithlink.rowsPerTask", 1_000_000)
# Windows over file lines or sample draws are partitioned into blocks of this many rows.
BLOCK_ROWS = Limit("spark.kithlink.blockRows", 65_536)
# A node whose degree exceeds this is a hub, and its adjacency list is split into chunks.
HUB_DEGREE = Limit("spark.kithlink.hubDegree", 512)
# A text file is read in ranges of this many bytes.
RANGE_BYTES = Limit("spark.kithlink.rangeBytes", 4 << 20)


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and bounds the number of rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
    )


def full_parallelism(spark: SparkSession) -> int:
    """Return a task count for stages whose cost depends on output size rather than input size.

    Adaptive query execution sizes tasks by input bytes and would over-coalesce these stages.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
