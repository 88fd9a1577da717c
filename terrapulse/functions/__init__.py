"""Column expressions shared by the operators, and the small Python helpers that run on executors.

Modules holding executor-side Python call ``ship_with_tasks`` when imported:
their code is then pickled by value into each task, so executors need no
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
