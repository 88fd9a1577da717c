"""End-to-end jobs. Each public job is a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that must leave files behind write them under a fresh run folder inside
the cluster's shared checkpoint folder (see ``terrapulse.sources.tables``).
"""
