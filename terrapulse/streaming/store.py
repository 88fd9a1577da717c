"""A versioned table folder with a ledger of applied batches.

Each change writes a complete new version under ``versions/<n>`` and then
appends one ledger row (batch id, version). The ledger row is the commit: a
version without one is ignored and rewritten on retry, and a batch id already
in the ledger is never applied again. Readers take the version of the highest
ledger row. The stored tables here are small aggregates (countries x
quarters), so a version is a full copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "batch_id string, version long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        if not _exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def current_version(self) -> int | None:
        return self.ledger().agg(F.max("version")).first()[0]

    def applied(self, batch_id: str) -> bool:
        return not self.ledger().where(F.col("batch_id") == batch_id).isEmpty()

    def read(self, schema: str | None = None) -> DataFrame:
        version = self.current_version()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.root}/versions/{version}")

    def commit(self, df: DataFrame, batch_id: str) -> bool:
        """Writes ``df`` as the next version and records ``batch_id``; False when already applied."""
        if self.applied(batch_id):
            return False
        version = self.current_version()
        nxt = 0 if version is None else version + 1
        df.write.mode("overwrite").parquet(f"{self.root}/versions/{nxt}")
        entry = self.spark.createDataFrame([(batch_id, nxt)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        return True
