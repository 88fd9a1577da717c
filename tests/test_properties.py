"""Properties: reports do not depend on partitioning, and raw records give the table report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, rows_of
from terrapulse.operators import activity as act
from terrapulse.operators import matching as mt
from terrapulse.operators import validation as v
from terrapulse.plans import mapping as mp
from terrapulse.plans import raw
from terrapulse.plans.inputs import SiteTables

SEP = "\x01"


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n: int):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))

    yield use
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _reports(t: SiteTables, split: int):
    posts = t.posts().repartition(split)
    comments = t.comments().repartition(split)
    users = t.users().repartition(split)
    return (
        act.sparse_report(users, posts, comments, t.mappings()),
        act.dense_report(users, posts, comments, t.mappings()),
    )


def test_reports_do_not_depend_on_partitioning(spark, sf001, partitions):
    t = SiteTables(spark, sf001)
    partitions(1)
    sparse_one, dense_one = (rows_of(df) for df in _reports(t, 1))
    partitions(13)
    sparse_many, dense_many = (rows_of(df) for df in _reports(t, 7))
    assert_same_bag(sparse_many, sparse_one)
    assert_same_bag(dense_many, dense_one)


def test_matches_do_not_depend_on_partitioning(spark, odd_dir, partitions):
    t = SiteTables(spark, odd_dir)
    tokens = mp.all_tokens(t)
    partitions(1)
    one = rows_of(mt.match_locations(t.users().select("location").coalesce(1), tokens))
    partitions(11)
    many = rows_of(mt.match_locations(t.users().select("location").repartition(5), tokens))
    assert_same_bag(many, one)


def _as_records(t: SiteTables):
    """The clean rows of the site tables written out as U+0001 records (made up from the tables for the test)."""
    strict = "yyyy-MM-dd'T'HH:mm:ss.SSS"

    def record(width: int, fields: dict):
        cols = [F.lit("")] * width
        for pos, col in fields.items():
            cols[pos] = F.coalesce(col, F.lit(""))  # concat_ws would skip a NULL and shift the fields after it
        return F.concat_ws(SEP, *cols)

    users = t.users().where(F.col("location").isNotNull())
    posts = t.posts().where(F.col("creation_date").isNotNull() & F.col("owner_user_id").isNotNull())
    comments = t.comments().where(
        F.col("creation_date").isNotNull() & F.col("user_id").isNotNull() & (F.col("user_id") != -1)
    )
    return (
        users.select(F.lit("users").alias("source"), record(14, {0: F.col("id").cast("string"), 6: F.col("location")}).alias("record"))
        .unionByName(posts.select(F.lit("posts").alias("source"), record(21, {
            0: F.col("id").cast("string"), 1: F.col("post_type_id").cast("string"),
            4: F.date_format("creation_date", strict), 8: F.col("owner_user_id").cast("string"),
        }).alias("record")))
        .unionByName(comments.select(F.lit("comments").alias("source"), record(6, {
            0: F.col("id").cast("string"), 3: F.date_format("creation_date", strict), 5: F.col("user_id").cast("string"),
        }).alias("record")))
    ), users, posts, comments


def test_records_report_equals_table_report_on_clean_input(spark, sf001):
    t = SiteTables(spark, sf001)
    dump, users, posts, comments = _as_records(t)
    from_records, quarantine = raw.report_from_records(v.read_dump(dump), t.mappings())
    from_tables = act.sparse_report(users, posts.where(F.col("id").isNotNull()), comments.where(F.col("id").isNotNull()), t.mappings())
    assert_same_bag(
        rows_of(from_records.select("kind", "country", "year", "quarter", "count")),
        rows_of(from_tables.select("kind", "country", "year", "quarter", "count")),
    )
    assert quarantine.count() == 0
