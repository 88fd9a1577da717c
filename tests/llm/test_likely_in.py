"""The bitmap filter before joins on few keys."""

from pyspark.sql import functions as F

from terrapulse.llm.texts import likely_in


def test_no_key_is_missed_and_few_others_pass(spark):
    rows = spark.range(-20_000, 20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = rows.union(spark.createDataFrame([(None, "y")], "doc_id long, text string"))
    keys = rows.where("doc_id % 10 = 0")
    passed = likely_in(rows, keys, "doc_id")
    assert passed.columns == rows.columns
    ids = {r[0] for r in passed.collect()}
    assert None not in ids and {i for i in range(-20_000, 20_000) if i % 10 == 0} <= ids
    assert len(ids) < 4000 + 0.1 * 36_000


def test_without_keys_nothing_passes(spark):
    rows = spark.range(10).withColumnRenamed("id", "doc_id")
    assert likely_in(rows, rows.limit(0), "doc_id").count() == 0
