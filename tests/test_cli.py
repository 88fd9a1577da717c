"""The command-line job list."""

from __future__ import annotations

import inspect

from terrapulse.__main__ import jobs


def test_jobs_take_spark_and_a_table_folder():
    found = jobs()
    for name in ("growth_ranking", "dense_activity_report", "location_mapping_build", "dump_activity_report"):
        assert name in found
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
