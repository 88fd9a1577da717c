"""Input tables and the shared working folder for written outputs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scans ``<data_dir>/<name>.parquet``, keeping only ``columns``.

    Selecting early lets the Parquet scan read just those columns.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scans a table that a catalog knows by ``name``."""
    return spark.read.table(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. Where a local session has none, one is set
    under its warehouse folder; on a cluster, where that may be one machine's disk,
    the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    chosen = f"{warehouse}/terrapulse-checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the shared checkpoint folder and returns it.

    Later stages then restart from stored data instead of recomputing the whole
    plan, also after an executor is lost. Writing a checkpoint runs the plan a
    second time after the eager count, so ``df`` is persisted for the duration:
    the write reads the persisted rows (recomputed only for a lost block), and
    the copy is released once the files exist.
    """
    shared_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh output folder for one run of ``job``.

    With ``out_dir`` the caller picks the place; otherwise a new folder under
    ``shared_dir`` is named for the job and a random run id, so runs never
    overwrite each other.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
