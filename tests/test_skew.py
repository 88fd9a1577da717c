"""A hot author: row-level joins split the skewed partition and keep every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrapulse.operators import activity as act

# Small thresholds so that a few thousand made-up rows count as skewed.
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _posts(spark, n: int):
    """Made-up posts; author 7 writes every third one."""
    owner = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100)
    return spark.range(n).select(
        "id", F.lit(1).alias("post_type_id"), F.lit(None).cast("timestamp_ntz").alias("creation_date"),
        owner.cast("long").alias("owner_user_id"),
    )


def test_hot_author_partition_is_split(skew_session):
    spark = skew_session
    n = 30000
    users = spark.range(2000).select("id", F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("country"))
    mapped = act.map_posts(_posts(spark, n), users)
    rows = mapped.collect()
    assert len(rows) == n
    assert sum(1 for r in rows if r.id % 3 == 0) == len(range(0, n, 3))
    plan = mapped._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_hot_author_counts_match_row_level_counts(skew_session):
    spark = skew_session
    posts = _posts(spark, 9000).withColumn("creation_date", F.lit("2020-05-01 00:00:00").cast("timestamp_ntz"))
    users = spark.range(2000).select("id", F.lit("X").alias("country"))
    counts = act.activity_counts(act.classify_posts(posts), users).collect()
    assert [(r.kind, r.country, r.year, r.quarter, r["count"]) for r in counts] == [("question", "X", 2020, 2, 9000)]
