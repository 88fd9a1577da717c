"""Command line: run one job over a table folder and save its result.

    spark-submit --py-files terrapulse.zip terrapulse/__main__.py growth_ranking /data/tables /data/out/ranking
    python -m terrapulse dense_activity_report /data/tables /data/out/dense --shuffle-partitions 8000

The job's own files (stage tables, reports, quarantines) go to its run folder
under the shared checkpoint folder; its result DataFrame is saved as Parquet
at the output path, replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from terrapulse.plans import audits, community, exports, growth, mapping, published, raw, reports
from terrapulse.settings import scale_builder

MODULES = (reports, growth, community, mapping, audits, exports, published, raw)


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="terrapulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="where the result is saved as Parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = scale_builder(SparkSession.builder.appName(f"terrapulse-{args.job}"), args.shuffle_partitions).getOrCreate()
    try:
        available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
