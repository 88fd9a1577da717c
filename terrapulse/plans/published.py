"""Tables published by name, for jobs that run after the one that made them.

A namespace is a folder on shared storage and each table a versioned folder in it, so
no catalog service is needed. Publishing again adds a version that replaces the rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators import activity as act
from terrapulse.plans.inputs import SiteTables
from terrapulse.sources.tables import run_dir
from terrapulse.streaming.store import VersionedTable

MAPPED_TABLES = ("users_mapped", "posts_mapped", "comments_mapped")


def publish(df: DataFrame, namespace: str, name: str) -> None:
    VersionedTable(df.sparkSession, f"{namespace}/{name}").commit(df, uuid.uuid4().hex)


def read_published(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    return VersionedTable(spark, f"{namespace}/{name}").read()


def profile_countries(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows per published table and country, from the tables' names alone."""
    parts = [
        read_published(spark, namespace, name).groupBy("country").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "country", "row_count")
        for name in MAPPED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def published_mapped_tables(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Publishes mapped members, posts and comments, then profiles them per country."""
    t = SiteTables(spark, data_dir)
    namespace = run_dir(spark, "published", namespace)
    members = act.map_users(t.users(), t.mappings())
    for name, df in zip(MAPPED_TABLES, (members, act.map_posts(t.posts(), members), act.map_comments(t.comments(), members))):
        publish(df, namespace, name)
    return profile_countries(spark, namespace)
