"""Session settings for running the jobs over very large tables.

The jobs rely on adaptive execution: shuffles start with many partitions and
are coalesced at runtime towards ``advisoryPartitionSizeInBytes``, skewed join
partitions (a member who wrote a third of all posts) are split, and a join side
is broadcast only when its measured runtime size is under the threshold.
Input splits and shuffle targets of 256 MB keep one task's data well inside
executor memory while holding the task count of a 100 TB scan to about 400,000.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
}


def scale_builder(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """``builder`` with ``SCALE_SETTINGS``; ``shuffle_partitions`` overrides the initial shuffle width.

    Set the initial width to a few times the cluster's cores or to the largest
    shuffle's size divided by 256 MB, whichever is larger; adaptive execution
    merges the partitions that turn out small.
    """
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
