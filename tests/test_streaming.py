"""The streamed comment report survives a restart, and batch merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from terrapulse.operators import activity as act
from terrapulse.streaming import comment_counts as cc
from terrapulse.streaming.merges import merge_comment_batch, refresh_mappings
from terrapulse.streaming.store import VersionedTable

SCHEMA = "id bigint, creation_date timestamp_ntz, user_id bigint"


def _comments(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_stream_restart_neither_loses_nor_double_counts(spark):
    root = tempfile.mkdtemp(prefix="terrapulse-stream-")
    members = spark.createDataFrame([(1, "Norway"), (2, "Peru"), (2, "Peru")], "id bigint, country string")
    d1 = dt.datetime(2020, 1, 5)
    d2 = dt.datetime(2021, 7, 1)
    first = [(1, d1, 1), (2, d1, 1), (3, None, 2), (4, d2, 9)]
    second = [(5, d1, 1), (6, d2, 2), (7, dt.datetime(2007, 1, 1), 1)]
    _comments(spark, first).repartition(2).write.mode("append").parquet(f"{root}/src")
    q = cc.start_comment_counts(spark, f"{root}/src", members, f"{root}/table", f"{root}/ck")
    q.awaitTermination()
    _comments(spark, second).write.mode("append").parquet(f"{root}/src")
    q = cc.start_comment_counts(spark, f"{root}/src", members, f"{root}/table", f"{root}/ck")
    q.awaitTermination()
    q = cc.start_comment_counts(spark, f"{root}/src", members, f"{root}/table", f"{root}/ck")
    q.awaitTermination()
    got = sorted(map(tuple, cc.read_comment_counts(spark, f"{root}/table").collect()), key=repr)
    assert got == sorted(
        [("Norway", 2020, 1, 3), ("Peru", None, None, 2), ("Peru", 2021, 3, 2), ("Norway", 2007, 1, 1)], key=repr
    )


def test_merge_applies_a_batch_once(spark):
    root = tempfile.mkdtemp(prefix="terrapulse-merge-")
    members = spark.createDataFrame([(1, "Norway")], "id bigint, country string")
    base = spark.createDataFrame(
        [("Norway", 2020, 1, 2), ("Norway", 2020, 2, 0)], "country string, year int, quarter int, comment_count bigint"
    )
    table = VersionedTable(spark, f"{root}/report")
    table.commit(base, "base")
    batch = _comments(spark, [(1, dt.datetime(2020, 4, 2), 1), (2, None, 1), (3, dt.datetime(2030, 1, 1), 1)])
    assert merge_comment_batch(table, batch, members, "b1") is True
    assert merge_comment_batch(table, batch, members, "b1") is False
    got = sorted(map(tuple, table.read().collect()))
    assert got == [("Norway", 2020, 1, 2), ("Norway", 2020, 2, 1)]


def test_mapping_refresh_appends_only_new_locations(spark):
    root = tempfile.mkdtemp(prefix="terrapulse-refresh-")
    path = os.path.join(root, "mappings")
    spark.createDataFrame([("Oslo", "Norway")], "location string, country string").write.parquet(path)
    tokens = spark.createDataFrame(
        [("Norway", 0, 0, "oslo"), ("Peru", 1, 0, "lima")], "country string, country_ord long, tier int, token string"
    )
    users = spark.createDataFrame([(1, "Oslo"), (2, "Lima, Peru"), (3, "zzz"), (4, None)], "id bigint, location string")
    before = set(os.listdir(path))
    refresh_mappings(spark, path, users, tokens)
    out = refresh_mappings(spark, path, users, tokens)
    assert sorted(map(tuple, out.collect())) == [("Lima, Peru", "Peru"), ("Oslo", "Norway")]
    assert before <= set(os.listdir(path))
    assert act.report_countries(out).count() == 2


def test_ledger_works_without_success_files(spark):
    root = tempfile.mkdtemp(prefix="terrapulse-ledger-")
    name = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(name.removeprefix("spark.hadoop."), "false")
    try:
        table = VersionedTable(spark, root)
        assert table.commit(spark.range(3), "a") and not table.commit(spark.range(9), "a")
        assert VersionedTable(spark, root).read().count() == 3
    finally:
        conf.set(name.removeprefix("spark.hadoop."), "true")
