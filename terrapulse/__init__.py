"""terrapulse: where is a Q&A community growing?

Spark DataFrame operators that turn free-text member locations into countries,
count questions, answers and comments per country and calendar quarter, fill the
empty quarters, fit a growth line per country and rank the fastest growers.

Sub-packages:

- ``sources``: table scans, TSV / quoted-TSV / record-file / JSON readers and writers.
- ``functions``: column expressions (strict integer and date parsing, quarters,
  escaping) and the HTML row extractor that runs on executors.
- ``operators``: DataFrame -> DataFrame building blocks (joins, counts, grids,
  trends, matching, gazetteer steps, validation).
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the incrementally maintained comment report and batch merges.
"""

__version__ = "0.1.0"
